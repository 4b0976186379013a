WITH wanted AS (
    SELECT DISTINCT address AS destination_address,
           upper(coalesce(nullif(chain, ''), nullif(withdraw_currency, ''), 'UNKNOWN')) AS chain,
           unnest(['SANCTIONS', 'AGE']) AS check_kind
    FROM withdrawals
    WHERE address <> ''
), classed AS (
    SELECT chain, check_kind,
           CASE WHEN c.check_kind IS NULL THEN 'missing'
                WHEN status IS NULL OR status IN ('', 'PENDING', 'ERROR') THEN 'open'
                WHEN epoch_us(last_checked_at) >= ({{as_of_ms}} - 86400000) * 1000 THEN 'fresh'
                ELSE 'stale' END AS class
    FROM wanted
    LEFT JOIN address_checks c USING (destination_address, chain, check_kind)
)
SELECT chain, check_kind, count(*) AS n_addresses,
       count(*) FILTER (class = 'missing') AS n_missing,
       count(*) FILTER (class = 'open') AS n_open,
       count(*) FILTER (class = 'stale') AS n_stale,
       count(*) FILTER (class = 'fresh') AS n_fresh
FROM classed
GROUP BY chain, check_kind
