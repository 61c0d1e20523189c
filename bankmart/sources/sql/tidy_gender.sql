CASE WHEN lower(trim($x, ' ')) = 'other' THEN 'other' ELSE {{tidy_label($x)}} END
