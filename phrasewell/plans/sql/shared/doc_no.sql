try_cast(regexp_extract(replace(label, 'doc', ''), '^[0-9]{1,18}$') AS BIGINT)
