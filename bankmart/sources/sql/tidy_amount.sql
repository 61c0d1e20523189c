CASE WHEN {{cent_amount($x)}} NOT IN (-9999, 999999999) THEN {{cent_amount($x)}} END
