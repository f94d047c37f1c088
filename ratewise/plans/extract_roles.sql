-- Role list of every logged lookup: the default list when absent or empty, else every digit run as INT.
SELECT request_id,
       CASE WHEN roles_raw IS NULL OR roles_raw = '' THEN [1, 5, 7, 22, 23, 28, 31, 32]
            ELSE list_transform(regexp_extract_all(roles_raw, '[0-9]+'), lambda x: TRY_CAST(x AS INTEGER)) END AS roles,
       (roles_raw IS NULL OR roles_raw = '') AS used_default
FROM lookup_requests
