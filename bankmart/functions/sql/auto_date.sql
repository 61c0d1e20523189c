try_strptime({{date_text($x)}}, ['%Y-%m-%d', '%m/%d/%Y'])::DATE
