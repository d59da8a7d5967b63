WITH RECURSIVE links AS (
    SELECT DISTINCT ts::DATE AS snapshot_date, unnest([base, quote]) AS asset, unnest([quote, base]) AS partner
    FROM stored_markets
    WHERE base IS NOT NULL AND quote IS NOT NULL
), reachable(snapshot_date, asset, member) AS (
    SELECT snapshot_date, asset, asset FROM links
    UNION
    SELECT links.snapshot_date, reachable.asset, partner
    FROM reachable JOIN links ON links.snapshot_date = reachable.snapshot_date AND links.asset = member
)
SELECT snapshot_date, asset, min(member) AS group_id, count(DISTINCT member) AS group_size,
       bool_or(member = 'usd') AS has_usd
FROM reachable
GROUP BY ALL
