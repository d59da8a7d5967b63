-- After each minute, the backlog is the worst excess of arrivals over intake in any stretch that ends with it.
WITH minutes AS (
    SELECT topic, date_trunc('minute', received_at) AS minute, count(*) AS arrived,
           sum(count(*)) OVER (PARTITION BY topic ORDER BY date_trunc('minute', received_at)) AS arrived_so_far
    FROM {{topic_messages}}
    GROUP BY topic, date_trunc('minute', received_at)
), limits AS (
    SELECT topic, headroom_pct, ceil(sum(arrived) * (100 + headroom_pct) / (100 * count(*)))::BIGINT AS minute_limit
    FROM (SELECT *, unnest([0, 25, 50, 100, 200]) AS headroom_pct FROM minutes)
    GROUP BY topic, headroom_pct
), stretches AS (
    SELECT limits.*, closing.minute,
           greatest(0, closing.arrived_so_far - opening.arrived_so_far + opening.arrived
                       - minute_limit * (date_diff('minute', opening.minute, closing.minute) + 1)) AS backlog
    FROM limits
    JOIN minutes AS closing USING (topic)
    JOIN minutes AS opening ON opening.topic = closing.topic AND opening.minute <= closing.minute
)
SELECT topic, headroom_pct, minute_limit, max(backlog)::BIGINT AS peak_backlog,
       arg_min(minute, (-backlog, minute)) FILTER (backlog > 0) AS peak_minute,
       peak_backlog / minute_limit AS peak_delay_minutes
FROM stretches
GROUP BY topic, headroom_pct, minute_limit
