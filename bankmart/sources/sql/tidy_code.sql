upper({{tidy_name($x)}})
