CASE WHEN regexp_full_match(<column>, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
     THEN round(try_cast(trim(<column>, ' ') AS DECIMAL(38, 20)), 2) END
