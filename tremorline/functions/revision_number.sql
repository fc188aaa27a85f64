CASE WHEN regexp_full_match(updated, '[0-9]{1,18}') THEN try_cast(updated AS BIGINT) END
