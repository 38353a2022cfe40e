CASE WHEN regexp_full_match(<column>, '\d\d/\d\d/\d{4}') AND NOT ends_with(<column>, '0000')
     THEN coalesce(try_strptime(<column>, '%m/%d/%Y'), try_strptime(<column>, '%d/%m/%Y'))::DATE
     ELSE $iso_date(<column>) END
