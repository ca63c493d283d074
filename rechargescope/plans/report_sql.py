"""Reference SQL (DuckDB dialect) for the report, counter, position and stream jobs.

Each constant states what the job of the same name returns, over the monitor's
tables registered as views under their own names.  Stream jobs are stated as
the batch grouping their final result must equal.
"""

from __future__ import annotations

from rechargescope.plans.batch_sql import FACTS_CTE

AS_OF = "TIMESTAMP '2025-11-17 12:00:00'"

_REQUESTS = r"""
, req AS (
    SELECT req_id, requested_at, md, day AS rday, k,
        CASE WHEN md = 'getProvInfo' AND regexp_full_match(day, '[0-9]{8}')
                  AND try_strptime(day, '%Y%m%d') IS NOT NULL THEN 'province_map'
             WHEN md = 'getPerMinuteInfo' AND regexp_full_match(k, '[0-9]{8}')
                  AND try_strptime(k, '%Y%m%d') IS NOT NULL THEN 'minute_chart' END AS handler
    FROM report_requests
)
"""

_MINUTE_OUTCOMES = """
, mo AS (
    SELECT minute, sum(succ)::BIGINT AS succ, (sum(total) - sum(succ))::BIGINT AS fail,
           sum(money)::DECIMAL(28, 2) AS money
    FROM rollup GROUP BY minute
)
"""

_PROVINCE_SUCCESS = """
, ps AS (SELECT day, province_code, sum(succ)::BIGINT AS value FROM rollup GROUP BY day, province_code)
"""

_BAND = """CASE WHEN value < 1 THEN '0' WHEN value < 1000 THEN '1-999' WHEN value < 5000 THEN '1000-4999'
     WHEN value < 10000 THEN '5000-9999' ELSE '10000+' END"""

_COUNTERS = """
, counters AS (
    SELECT 'A-' || day AS key, 'total' AS field, sum(total)::VARCHAR AS value FROM rollup GROUP BY day
    UNION ALL SELECT 'A-' || day, 'succ', sum(succ)::VARCHAR FROM rollup GROUP BY day
    UNION ALL SELECT 'A-' || day, 'money', sum(money)::DECIMAL(28, 2)::VARCHAR FROM rollup GROUP BY day
    UNION ALL SELECT 'A-' || day, 'timer', sum(timer)::VARCHAR FROM rollup GROUP BY day
    UNION ALL SELECT 'P-' || day, province_code, sum(succ)::VARCHAR FROM rollup GROUP BY day, province_code
    UNION ALL SELECT 'C-' || minute, 'succ', sum(succ)::VARCHAR FROM rollup GROUP BY minute
    UNION ALL SELECT 'C-' || minute, 'money', sum(money)::DECIMAL(28, 2)::VARCHAR FROM rollup GROUP BY minute
    UNION ALL SELECT 'B-' || hour, 'total', sum(total)::VARCHAR FROM rollup GROUP BY hour
    UNION ALL SELECT 'B-' || hour, 'succ', sum(succ)::VARCHAR FROM rollup GROUP BY hour
)
"""

_PARTITIONS = """
WITH ranges AS (
    SELECT topic, kafka_partition, min(kafka_offset) AS earliest, max(kafka_offset) + 1 AS latest_end
    FROM notify_log GROUP BY topic, kafka_partition
)
"""

FAILURE_RATE_ALERTS_SQL = FACTS_CTE + """
SELECT minute, total, fail, fail / total AS fail_rate FROM (
    SELECT minute, sum(total)::BIGINT AS total, (sum(total) - sum(succ))::BIGINT AS fail
    FROM rollup GROUP BY minute
) WHERE total >= 20 AND fail / total >= 0.5
"""

DAILY_KPI_TREND_SQL = FACTS_CTE + """
, d AS (
    SELECT day, sum(total)::BIGINT AS total, sum(money)::DECIMAL(28, 2) AS money, sum(succ) / sum(total) AS success_rate
    FROM rollup GROUP BY day
)
SELECT day, total, money, success_rate,
       lag(day) OVER w AS prev_day, lag(total) OVER w AS prev_total, lag(money) OVER w AS prev_money,
       lag(success_rate) OVER w AS prev_success_rate,
       total - lag(total) OVER w AS total_change,
       (money - lag(money) OVER w)::DECIMAL(29, 2) AS money_change
FROM d WINDOW w AS (ORDER BY day)
"""

PEAK_MINUTE_DAILY_SQL = FACTS_CTE + """
, m AS (
    SELECT day, minute, sum(total)::BIGINT AS total, sum(succ)::BIGINT AS succ, sum(money)::DECIMAL(28, 2) AS money
    FROM rollup GROUP BY day, minute
)
SELECT day, minute, total, succ, money FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY total DESC, minute ASC) AS rn FROM m
) WHERE rn = 1
"""

COUNTER_SYNC_SQL = FACTS_CTE + _COUNTERS + "SELECT key, field, value FROM counters"

COUNTER_MERGE_SQL = FACTS_CTE + _COUNTERS + """
SELECT coalesce(d.key, c.key) AS key, coalesce(d.field, c.field) AS field,
    CASE WHEN c.value IS NULL AND (left(d.key, 2) NOT IN ('A-', 'P-', 'C-', 'B-') OR TRY_CAST(d.value AS DECIMAL(38, 10)) IS NULL)
             THEN d.value
         WHEN coalesce(d.field, c.field) = 'money' AND NOT starts_with(coalesce(d.key, c.key), 'P-') THEN
             (coalesce(round(TRY_CAST(d.value AS DECIMAL(38, 10)), 2), 0) + coalesce(c.value::DECIMAL(38, 2), 0))::DECIMAL(28, 2)::VARCHAR
         ELSE (coalesce(TRY_CAST(d.value AS DECIMAL(38, 10)), 0) + coalesce(c.value::DECIMAL(38, 2), 0))::BIGINT::VARCHAR
    END AS value
FROM (SELECT key, field, value FROM counter_dump) d
FULL OUTER JOIN counters c ON d.key = c.key AND d.field = c.field
"""

PROVINCE_REPORT_SQL = FACTS_CTE + _PROVINCE_SUCCESS + """
SELECT ps.day, ps.province_code, p.name, ps.value
FROM ps LEFT JOIN province_names p ON p.province_code = ps.province_code
"""

PROVINCE_BANDS_SQL = FACTS_CTE + _PROVINCE_SUCCESS + f"""
SELECT ps.day, ps.province_code, p.name, ps.value, {_BAND} AS band
FROM ps LEFT JOIN province_names p ON p.province_code = ps.province_code
"""

PROVINCE_MAP_JOB_SQL = FACTS_CTE + _PROVINCE_SUCCESS + _REQUESTS + f"""
SELECT r.req_id, ps.province_code, p.name, ps.value, {_BAND} AS band,
       CASE WHEN p.name IS NULL THEN '{{"value":' || ps.value || '}}'
            ELSE '{{"name":' || to_json(p.name)::VARCHAR || ',"value":' || ps.value || '}}' END AS json
FROM req r JOIN ps ON ps.day = r.rday
LEFT JOIN province_names p ON p.province_code = ps.province_code
WHERE r.handler = 'province_map'
"""

MINUTE_CHART_JOB_SQL = FACTS_CTE + _MINUTE_OUTCOMES + _REQUESTS + """
SELECT req_id, minute, succ, fail, money,
       '{"reChargeSuccCount":' || succ || ',"reChargeFailCount":' || fail
       || ',"reChargeMoney":' || money::VARCHAR || '}' AS json
FROM (
    SELECT r.req_id, r.k || strftime(r.requested_at, '%H%M') AS minute,
           coalesce(mo.succ, 0)::BIGINT AS succ, coalesce(mo.fail, 0)::BIGINT AS fail,
           coalesce(mo.money, 0)::DECIMAL(28, 2) AS money
    FROM req r LEFT JOIN mo ON mo.minute = r.k || strftime(r.requested_at, '%H%M')
    WHERE r.handler = 'minute_chart'
)
"""

TRAILING_MINUTES_SQL = FACTS_CTE + _REQUESTS + """
, asked AS (
    SELECT req_id, strptime(k || strftime(requested_at, '%H%M'), '%Y%m%d%H%M') AS as_of
    FROM req WHERE handler = 'minute_chart'
),
w AS (
    SELECT req_id, s::INT AS slot, strftime(as_of - to_minutes((s - 1)::BIGINT), '%Y%m%d%H%M') AS minute
    FROM asked, range(1, 11) t(s)
),
ms AS (SELECT minute, sum(succ)::BIGINT AS succ, sum(money)::DECIMAL(28, 2) AS money FROM rollup GROUP BY minute)
SELECT w.req_id, w.slot, w.minute, coalesce(ms.succ, 0)::BIGINT AS succ,
       coalesce(trunc(ms.money), 0)::BIGINT AS money
FROM w LEFT JOIN ms ON ms.minute = w.minute
"""

DAY_MINUTE_SERIES_SQL = FACTS_CTE + _MINUTE_OUTCOMES + """
, days AS (SELECT DISTINCT day FROM rollup),
grid AS (
    SELECT day || lpad((i // 60)::VARCHAR, 2, '0') || lpad((i % 60)::VARCHAR, 2, '0') AS minute
    FROM days, range(1440) t(i)
)
SELECT g.minute, coalesce(mo.succ, 0)::BIGINT AS succ, coalesce(mo.fail, 0)::BIGINT AS fail,
       coalesce(mo.money, 0)::DECIMAL(28, 2) AS money
FROM grid g LEFT JOIN mo ON mo.minute = g.minute
"""

REPORT_REQUEST_VALIDATION_SQL = "WITH dummy AS (SELECT 1)" + _REQUESTS + """
SELECT req_id, handler,
       CASE WHEN handler IS NOT NULL THEN NULL
            WHEN md IN ('getProvInfo', 'getPerMinuteInfo') THEN 'bad_param'
            ELSE 'unknown_method' END AS reason
FROM req
"""

RESTART_POSITIONS_SQL = _PARTITIONS + """
, saved AS (SELECT topic, partitions, "offset" AS saved FROM stream_offset WHERE groupid = 'topup-monitor')
SELECT r.topic, r.kafka_partition, s.saved, r.earliest, r.latest_end,
       CASE WHEN s.saved IS NULL THEN r.earliest ELSE greatest(s.saved, r.earliest) END AS start
FROM ranges r LEFT JOIN saved s ON s.topic = r.topic AND s.partitions = r.kafka_partition
"""

CONSUMER_LAG_SQL = _PARTITIONS + """
, groups AS (SELECT DISTINCT groupid FROM stream_offset),
starts AS (
    SELECT g.groupid, r.topic, r.kafka_partition,
           CASE WHEN s."offset" IS NULL THEN r.earliest ELSE greatest(s."offset", r.earliest) END AS start
    FROM groups g CROSS JOIN ranges r
    LEFT JOIN stream_offset s ON s.groupid = g.groupid AND s.topic = r.topic AND s.partitions = r.kafka_partition
),
offsets AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM notify_log)
SELECT st.groupid, st.topic, st.kafka_partition, st.start,
       (SELECT count(*) FROM offsets o WHERE o.topic = st.topic AND o.kafka_partition = st.kafka_partition
                                          AND o.kafka_offset >= st.start)::BIGINT AS pending
FROM starts st
"""

COMMIT_POSITIONS_SQL = """
WITH done AS (
    SELECT topic, 'topup-monitor' AS groupid, kafka_partition AS partitions, max(kafka_offset) + 1 AS "offset"
    FROM notify_log GROUP BY topic, kafka_partition
)
SELECT topic, groupid, partitions, "offset" FROM stream_offset s
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.topic = s.topic AND d.groupid = s.groupid AND d.partitions = s.partitions)
UNION ALL
SELECT topic, groupid, partitions, "offset" FROM done
"""

READ_TOPIC_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM notify_log
WHERE topic IN ('topup-notify', 'topup-notify-legacy')
"""

READ_POSITIONS_DB_SQL = """
SELECT topic, groupid, partitions, "offset" FROM stream_offset WHERE groupid = 'topup-monitor'
"""

LOG_LINES_SQL = "SELECT value FROM notify_log WHERE value IS NOT NULL"

REJECT_SUMMARY_SQL = FACTS_CTE + """
SELECT kafka_ts::DATE AS arrival_day, reason, count(*)::BIGINT AS rejects
FROM outcomes WHERE outcome = 'rejected' GROUP BY ALL
"""

INPUT_RECONCILIATION_SQL = FACTS_CTE + """
SELECT topic, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE outcome = 'rejected')::BIGINT AS rejected,
       count(*) FILTER (WHERE outcome = 'other_service')::BIGINT AS other_service,
       count(*) FILTER (WHERE outcome = 'fact')::BIGINT AS facts,
       count(*) FILTER (WHERE outcome = 'fact' AND ok)::BIGINT AS successes
FROM outcomes GROUP BY topic
"""

DUPLICATE_REQUESTS_SQL = FACTS_CTE + """
SELECT request_id, count(*)::BIGINT AS messages, count(DISTINCT value)::BIGINT AS distinct_values,
       min(kafka_ts) AS first_arrival, max(kafka_ts) AS last_arrival
FROM facts GROUP BY request_id HAVING count(*) >= 2
"""

COUNTER_LOOKUP_SQL = "SELECT key, field, value FROM counter_dump WHERE starts_with(key, 'C-20251102')"

TOP_PROVINCES_DAILY_SQL = FACTS_CTE + """
, ps AS (SELECT day, province_code, sum(succ)::BIGINT AS succ FROM rollup GROUP BY day, province_code)
SELECT r.day, r."rank"::INT AS "rank", r.province_code, p.name, r.succ FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY succ DESC, province_code ASC) AS "rank" FROM ps
) r LEFT JOIN province_names p ON p.province_code = r.province_code
WHERE r."rank" <= 5
"""

FAILURE_CODE_BREAKDOWN_SQL = FACTS_CTE + """
SELECT day, bussinessRst AS result_code, count(*)::BIGINT AS failures FROM facts WHERE NOT is_success GROUP BY ALL
"""

LATENCY_OUTLIERS_SQL = FACTS_CTE + """
SELECT day, "rank"::INT AS "rank", request_id, province_code, duration_ms, topic, kafka_partition, kafka_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY duration_ms DESC, topic, kafka_partition, kafka_offset) AS "rank"
    FROM facts WHERE is_success
) WHERE "rank" <= 10
"""

_WINDOW_MEASURES = """count(*)::BIGINT AS total, sum(is_success::INT)::BIGINT AS succ,
       sum(fee)::DECIMAL(28, 2) AS money"""

STREAM_TOTALS_MINUTE_SQL = FACTS_CTE + f"""
SELECT strptime(minute, '%Y%m%d%H%M') AS window_start, strptime(minute, '%Y%m%d%H%M') + INTERVAL 1 MINUTE AS window_end,
       {_WINDOW_MEASURES}, sum(duration_ms)::BIGINT AS timer
FROM facts GROUP BY minute
"""

STREAM_TOTALS_HOUR_PROVINCE_SQL = FACTS_CTE + f"""
SELECT strptime(hour, '%Y%m%d%H') AS window_start, strptime(hour, '%Y%m%d%H') + INTERVAL 1 HOUR AS window_end,
       province_code, {_WINDOW_MEASURES}, sum(duration_ms)::BIGINT AS timer
FROM facts GROUP BY hour, province_code
"""

STREAM_TOTALS_DAY_SQL = FACTS_CTE + f"""
SELECT strptime(day, '%Y%m%d') AS window_start, strptime(day, '%Y%m%d') + INTERVAL 1 DAY AS window_end,
       {_WINDOW_MEASURES}, sum(duration_ms)::BIGINT AS timer
FROM facts GROUP BY day
"""

SLIDING_TEN_MINUTE_TOTALS_SQL = FACTS_CTE + f"""
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, {_WINDOW_MEASURES}
FROM (SELECT *, strptime(minute, '%Y%m%d%H%M') - to_minutes(k) AS window_start FROM facts, range(0, 10) t(k))
GROUP BY window_start
"""

LATE_ARRIVALS_SQL = FACTS_CTE + """
SELECT day,
       CASE WHEN lateness < 60 THEN '<1m' WHEN lateness < 600 THEN '1m-10m' WHEN lateness < 3600 THEN '10m-1h'
            WHEN lateness < 172800 THEN '1h-48h' ELSE '>=48h' END AS band,
       count(*)::BIGINT AS facts
FROM (SELECT day, (epoch_us(kafka_ts) - epoch_us(strptime(minute, '%Y%m%d%H%M'))) / 1e6 AS lateness FROM facts)
GROUP BY ALL
"""

ARRIVAL_THROUGHPUT_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts FROM notify_log),
p AS (
    SELECT topic, date_trunc('minute', kafka_ts) AS arrival_minute, kafka_partition, count(*) AS n
    FROM m GROUP BY ALL
)
SELECT topic, arrival_minute, sum(n)::BIGINT AS messages, max(n)::BIGINT AS busiest_partition_messages
FROM p GROUP BY ALL
"""

# What the facts in w write to each counter.
_COUNTER_WRITES = """writes AS (
    SELECT 'A-' || day AS key, kafka_ts, 'total' AS field, 1::DECIMAL(38, 2) AS amt FROM w
    UNION ALL SELECT 'A-' || day, kafka_ts, 'succ', is_success::INT FROM w
    UNION ALL SELECT 'A-' || day, kafka_ts, 'money', fee FROM w
    UNION ALL SELECT 'A-' || day, kafka_ts, 'timer', duration_ms FROM w
    UNION ALL SELECT 'P-' || day, kafka_ts, province_code, is_success::INT FROM w
    UNION ALL SELECT 'C-' || minute, kafka_ts, 'succ', is_success::INT FROM w
    UNION ALL SELECT 'C-' || minute, kafka_ts, 'money', fee FROM w
    UNION ALL SELECT 'B-' || hour, kafka_ts, 'total', 1 FROM w
    UNION ALL SELECT 'B-' || hour, kafka_ts, 'succ', is_success::INT FROM w
)
"""

LIVE_COUNTERS_SQL = FACTS_CTE + f"""
, w AS (SELECT * FROM facts WHERE kafka_ts <= {AS_OF}),
""" + _COUNTER_WRITES + f""",
key_writes AS (
    SELECT key, kafka_ts, lag(kafka_ts) OVER (PARTITION BY key ORDER BY kafka_ts) AS prev
    FROM (SELECT DISTINCT key, kafka_ts FROM writes)
),
runs AS (
    SELECT key, max(kafka_ts) AS last_write,
           max(CASE WHEN epoch_us(kafka_ts) - epoch_us(prev) >= 172800000000 THEN kafka_ts END) AS run_start
    FROM key_writes GROUP BY key
),
alive AS (
    SELECT key, run_start, last_write + INTERVAL 48 HOUR AS expires_at FROM runs
    WHERE {AS_OF} < last_write + INTERVAL 48 HOUR
)
SELECT wr.key, wr.field,
       CASE WHEN wr.field = 'money' AND NOT starts_with(wr.key, 'P-') THEN sum(wr.amt)::DECIMAL(28, 2)::VARCHAR
            ELSE sum(wr.amt)::BIGINT::VARCHAR END AS value,
       a.expires_at
FROM writes wr JOIN alive a ON a.key = wr.key
WHERE a.run_start IS NULL OR wr.kafka_ts >= a.run_start
GROUP BY wr.key, wr.field, a.expires_at
"""

PROVINCE_SETTLEMENT_SQL = FACTS_CTE + """
, good AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY kafka_ts, topic, kafka_partition, kafka_offset) = 1 AS stands
    FROM facts WHERE is_success
)
SELECT g.day, g.province_code, any_value(p.name) AS name, count(*)::BIGINT AS counted_succ,
       sum(fee)::DECIMAL(28, 2) AS counted_money, count(*) FILTER (stands)::BIGINT AS orders,
       coalesce(sum(fee) FILTER (stands), 0)::DECIMAL(28, 2) AS money,
       coalesce(sum(fee) FILTER (NOT stands), 0)::DECIMAL(29, 2) AS excess_money
FROM good g LEFT JOIN province_names p ON p.province_code = g.province_code
GROUP BY g.day, g.province_code
"""

PROVINCE_VOLUME_DROPS_SQL = FACTS_CTE + """
, hourly AS (
    SELECT strptime(hour, '%Y%m%d%H') AS starts, province_code, sum(total) AS total FROM rollup GROUP BY hour, province_code
),
slots AS (
    SELECT DISTINCT starts + to_days(k::INT) AS starts, province_code FROM hourly, range(1, 8) r(k)
),
usual AS (
    SELECT s.starts, s.province_code, sum(h.total) / 7.0::DOUBLE AS expected
    FROM slots s JOIN hourly h ON h.province_code = s.province_code AND h.starts < s.starts AND h.starts >= s.starts - INTERVAL 7 DAY
        AND hour(h.starts) = hour(s.starts)
    WHERE s.starts <= (SELECT max(starts) FROM hourly) GROUP BY s.starts, s.province_code
)
SELECT strftime(u.starts, '%Y%m%d%H') AS hour, u.province_code, p.name, coalesce(h.total, 0)::BIGINT AS total, expected,
       expected >= 20 AND coalesce(h.total, 0) <= 0.5 * expected AS is_drop
FROM usual u LEFT JOIN hourly h ON h.starts = u.starts AND h.province_code = u.province_code
LEFT JOIN province_names p ON p.province_code = u.province_code
"""

PROVINCE_OUTAGES_SQL = FACTS_CTE + """
, successes AS (SELECT province_code, minute FROM rollup WHERE succ > 0),
failed AS (
    SELECT r.province_code, r.minute, r.total,
           (SELECT min(s.minute) FROM successes s WHERE s.province_code = r.province_code AND s.minute > r.minute) AS recovered_minute
    FROM rollup r WHERE r.succ = 0
)
SELECT f.province_code, p.name, min(f.minute) AS first_minute, max(f.minute) AS last_minute, f.recovered_minute, sum(f.total)::BIGINT AS failures
FROM failed f LEFT JOIN province_names p ON p.province_code = f.province_code
GROUP BY f.province_code, p.name, f.recovered_minute HAVING sum(f.total) >= 5
"""

REPORT_REFRESH_SQL = FACTS_CTE + """
, reported AS (
    SELECT 'day' AS report, day AS bucket, '' AS province, * FROM facts
    UNION ALL SELECT 'hour', hour, '', * FROM facts
    UNION ALL SELECT 'minute', minute, '', * FROM facts
    UNION ALL SELECT 'province_day', day, province_code, * FROM facts
    UNION ALL SELECT 'province_hour', hour, province_code, * FROM facts
)
SELECT report, bucket, province AS province_code, count(*)::BIGINT AS total, count(*) FILTER (is_success)::BIGINT AS succ,
       count(*) FILTER (NOT is_success)::BIGINT AS fail, sum(fee)::DECIMAL(28, 2) AS money, sum(duration_ms)::BIGINT AS timer,
       count(*) FILTER (is_success)::DOUBLE / count(*) AS success_rate, sum(duration_ms)::DOUBLE / count(*) AS avg_duration_ms,
       max(kafka_ts) AS updated_at
FROM reported GROUP BY report, bucket, province
"""

COUNTER_ARCHIVE_SQL = FACTS_CTE + ", w AS (SELECT * FROM facts)," + _COUNTER_WRITES + """
, moments AS (
    SELECT key, kafka_ts, epoch_us(kafka_ts) - epoch_us(lag(kafka_ts) OVER (PARTITION BY key ORDER BY kafka_ts)) >= 172800000000 AS restarts
    FROM (SELECT DISTINCT key, kafka_ts FROM writes)
),
numbered AS (SELECT key, kafka_ts, count(*) FILTER (restarts) OVER (PARTITION BY key ORDER BY kafka_ts) AS run FROM moments),
runs AS (SELECT key, min(kafka_ts) AS started_at, max(kafka_ts) + INTERVAL 48 HOUR AS expired_at FROM numbered GROUP BY key, run)
SELECT wr.key, wr.field, r.started_at, r.expired_at,
       CASE WHEN wr.field = 'money' AND NOT starts_with(wr.key, 'P-') THEN sum(wr.amt)::DECIMAL(28, 2)::VARCHAR
            ELSE sum(wr.amt)::BIGINT::VARCHAR END AS value
FROM writes wr JOIN runs r ON r.key = wr.key AND wr.kafka_ts >= r.started_at AND wr.kafka_ts < r.expired_at
WHERE r.expired_at <= (SELECT max(kafka_ts) FROM notify_log)
GROUP BY wr.key, wr.field, r.started_at, r.expired_at
"""

LOG_ARCHIVE_SQL = """
WITH msgs AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM notify_log),
gaps AS (
    SELECT *, kafka_offset - lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) - 1 AS missing FROM msgs
)
SELECT kafka_ts::DATE AS arrival_day, topic, kafka_partition, count(*)::BIGINT AS messages, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes, coalesce(sum(missing), 0)::BIGINT AS missing_offsets
FROM gaps GROUP BY kafka_ts::DATE, topic, kafka_partition
"""
