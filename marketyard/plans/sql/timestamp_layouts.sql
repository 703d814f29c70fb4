CASE WHEN regexp_full_match(__td, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(__td, '%Y-%m-%d %H:%M:%S')
     WHEN regexp_full_match(__td, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(__td, '%Y-%m-%dT%H:%M:%S')
     WHEN regexp_full_match(__td, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(__td, '%Y-%m-%d')
     WHEN regexp_full_match(__td, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(__td, '%m/%d/%Y') END
