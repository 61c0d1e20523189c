try_strptime(
    {{date_text($x)}}, ['%Y-%m-%d', '%Y/%m/%d', '%d/%m/%Y', '%d-%m-%Y', '%m/%d/%Y %H:%M']
)::DATE
