CASE WHEN regexp_full_match(<column>, '\d{4}-\d\d-\d\d') AND NOT starts_with(<column>, '0000')
     THEN try_strptime(<column>, '%Y-%m-%d')::DATE END
