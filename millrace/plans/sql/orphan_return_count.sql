SELECT CAST(count(*) FILTER (WHERE is_orphaned) AS BIGINT) AS orphaned_returns, CAST(count(*) AS BIGINT) AS total_returns
FROM returns_matched
