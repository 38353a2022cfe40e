CASE WHEN regexp_full_match(<column>, ' *[+-]?\d+ *') THEN trim(<column>, ' ') END
