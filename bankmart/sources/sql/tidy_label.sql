lower({{tidy_name($x)}})
