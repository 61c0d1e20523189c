SELECT wanted AS product_type, count(product_type) AS acquisitions
FROM (VALUES ('Term Credit Card'), ('Credit Card')) AS tiles (wanted)
LEFT JOIN {{acquisition_details}} ON product_type = wanted
GROUP BY wanted
