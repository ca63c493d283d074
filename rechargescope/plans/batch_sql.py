"""Reference SQL (DuckDB dialect) for the batch reports, used to test the Spark jobs.

Each constant states in plain SQL what the job of the same name returns, over
the monitor's tables registered as views under their own names.  The SQL
parses JSON with DuckDB's own reader, so it checks the Spark classification
independently rather than restating it.
"""

from __future__ import annotations

# Distinct messages, their six members, outcome and typed fact columns.
FACTS_CTE = r"""
WITH msgs AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM notify_log
),
parsed AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' END, false) AS is_object
    FROM msgs
),
fields AS (
    SELECT topic, kafka_partition, kafka_offset, kafka_ts, value, is_object,
           CASE WHEN is_object THEN json_extract_string(value, '$.serviceName') END AS serviceName,
           CASE WHEN is_object THEN json_extract_string(value, '$.bussinessRst') END AS bussinessRst,
           CASE WHEN is_object THEN json_extract_string(value, '$.chargefee') END AS chargefee,
           CASE WHEN is_object THEN json_extract_string(value, '$.requestId') END AS requestId,
           CASE WHEN is_object THEN json_extract_string(value, '$.receiveNotifyTime') END AS receiveNotifyTime,
           CASE WHEN is_object THEN json_extract_string(value, '$.provinceCode') END AS provinceCode
    FROM parsed
),
typed AS (
    SELECT *,
           bussinessRst = '0000' AS ok,
           CASE WHEN regexp_full_match(substr(requestId, 1, 17), '[0-9]{17}') THEN
               try_strptime(substr(requestId, 1, 14) || substr(requestId, 15, 3), '%Y%m%d%H%M%S%g') END AS req_ts,
           CASE WHEN regexp_full_match(substr(requestId, 1, 12), '[0-9]{12}') THEN
               try_strptime(substr(requestId, 1, 12), '%Y%m%d%H%M') END AS req_min_ts,
           CASE WHEN regexp_full_match(receiveNotifyTime, '[0-9]{17}') THEN
               try_strptime(receiveNotifyTime, '%Y%m%d%H%M%S%g') END AS notify_ts,
           CASE WHEN regexp_full_match(chargefee, '-?[0-9]+(\.[0-9]+)?') THEN
               TRY_CAST(chargefee AS DECIMAL(38, 10)) END AS fee_exact
    FROM fields
),
classified AS (
    SELECT *,
        CASE
            WHEN NOT is_object THEN 'malformed_json'
            WHEN serviceName IS NULL THEN 'missing_service'
            WHEN lower(serviceName) <> 'rechargenotifyreq' THEN NULL
            WHEN bussinessRst IS NULL THEN 'missing_result'
            WHEN requestId IS NULL THEN 'bad_request_id'
            WHEN ok AND req_ts IS NULL THEN 'bad_request_id'
            WHEN NOT ok AND req_min_ts IS NULL THEN 'bad_request_id'
            WHEN ok AND fee_exact IS NULL THEN 'bad_fee'
            WHEN ok AND notify_ts IS NULL THEN 'bad_notify_time'
            WHEN provinceCode IS NULL THEN 'missing_province'
        END AS reason
    FROM typed
),
outcomes AS (
    SELECT *,
        CASE WHEN reason IS NOT NULL THEN 'rejected'
             WHEN lower(serviceName) <> 'rechargenotifyreq' THEN 'other_service'
             ELSE 'fact' END AS outcome
    FROM classified
),
facts AS (
    SELECT topic, kafka_partition, kafka_offset, kafka_ts, value, bussinessRst,
           requestId AS request_id,
           substr(requestId, 1, 8) AS day,
           substr(requestId, 1, 10) AS hour,
           substr(requestId, 1, 12) AS minute,
           provinceCode AS province_code,
           ok AS is_success,
           CASE WHEN ok THEN round(fee_exact, 2) ELSE 0 END::DECIMAL(18, 2) AS fee,
           CASE WHEN ok THEN date_diff('millisecond', req_ts, notify_ts) ELSE 0 END::BIGINT AS duration_ms
    FROM outcomes WHERE outcome = 'fact'
),
rollup AS (
    SELECT substr(minute, 1, 8) AS day, substr(minute, 1, 10) AS hour, minute, province_code,
           count(*)::BIGINT AS total,
           sum(is_success::INT)::BIGINT AS succ,
           sum(fee)::DECIMAL(28, 2) AS money,
           sum(duration_ms)::BIGINT AS timer
    FROM facts GROUP BY minute, province_code
)
"""

RECHARGE_ROLLUP_SQL = FACTS_CTE + "SELECT * FROM rollup"

DAILY_OVERVIEW_SQL = FACTS_CTE + """
SELECT day, sum(total)::BIGINT AS total, sum(succ)::BIGINT AS succ,
       sum(money)::DECIMAL(28, 2) AS money, sum(timer)::BIGINT AS timer
FROM rollup GROUP BY day
"""

DAILY_KPIS_SQL = FACTS_CTE + """
SELECT day, total, succ, money, timer,
       succ / total AS success_rate,
       timer / total AS avg_duration_ms,
       CASE WHEN succ = 0 THEN NULL ELSE timer / succ END AS avg_success_duration_ms
FROM (
    SELECT day, sum(total)::BIGINT AS total, sum(succ)::BIGINT AS succ,
           sum(money)::DECIMAL(28, 2) AS money, sum(timer)::BIGINT AS timer
    FROM rollup GROUP BY day
)
"""

HOURLY_STATS_SQL = FACTS_CTE + """
SELECT hour, sum(total)::BIGINT AS total, sum(succ)::BIGINT AS succ FROM rollup GROUP BY hour
"""

HOURLY_OVERVIEW_SQL = FACTS_CTE + """
SELECT hour, total, succ, money, timer,
       succ / total AS success_rate,
       timer / total AS avg_duration_ms,
       CASE WHEN succ = 0 THEN NULL ELSE timer / succ END AS avg_success_duration_ms
FROM (
    SELECT hour, sum(total)::BIGINT AS total, sum(succ)::BIGINT AS succ,
           sum(money)::DECIMAL(28, 2) AS money, sum(timer)::BIGINT AS timer
    FROM rollup GROUP BY hour
)
"""

MINUTE_STATS_SQL = FACTS_CTE + """
SELECT minute, sum(succ)::BIGINT AS succ, sum(money)::DECIMAL(28, 2) AS money FROM rollup GROUP BY minute
"""

MINUTE_OUTCOMES_SQL = FACTS_CTE + """
SELECT minute, sum(succ)::BIGINT AS succ, (sum(total) - sum(succ))::BIGINT AS fail,
       sum(money)::DECIMAL(28, 2) AS money
FROM rollup GROUP BY minute
"""

PROVINCE_SUCCESS_SQL = FACTS_CTE + """
SELECT day, province_code, sum(succ)::BIGINT AS succ FROM rollup GROUP BY day, province_code
"""

PROVINCE_SUCCESS_HOURLY_SQL = FACTS_CTE + """
SELECT hour, province_code, sum(succ)::BIGINT AS succ FROM rollup GROUP BY hour, province_code
"""

PROVINCE_FAILURES_SQL = FACTS_CTE + """
SELECT day, province_code, (sum(total) - sum(succ))::BIGINT AS fail FROM rollup GROUP BY day, province_code
"""

PROVINCE_FAILURES_HOURLY_SQL = FACTS_CTE + """
SELECT hour, province_code, (sum(total) - sum(succ))::BIGINT AS fail FROM rollup GROUP BY hour, province_code
"""

DAILY_PROVINCE_OVERVIEW_SQL = FACTS_CTE + """
SELECT r.day, r.province_code, p.name, r.total, r.succ, r.total - r.succ AS fail, r.money, r.timer,
       r.succ / r.total AS success_rate,
       CASE WHEN r.succ = 0 THEN NULL ELSE r.timer / r.succ END AS avg_success_duration_ms
FROM (
    SELECT day, province_code, sum(total)::BIGINT AS total, sum(succ)::BIGINT AS succ,
           sum(money)::DECIMAL(28, 2) AS money, sum(timer)::BIGINT AS timer
    FROM rollup GROUP BY day, province_code
) r LEFT JOIN province_names p ON p.province_code = r.province_code
"""

PARSE_LOG_SQL = FACTS_CTE + """
SELECT topic, kafka_partition, kafka_offset, value, is_object, serviceName, bussinessRst, chargefee,
       requestId, receiveNotifyTime, provinceCode
FROM fields
"""

FILTER_RECHARGE_SQL = FACTS_CTE + """
SELECT topic, kafka_partition, kafka_offset, serviceName FROM fields
WHERE lower(serviceName) = 'rechargenotifyreq'
"""

RECHARGE_FACTS_SQL = FACTS_CTE + """
SELECT topic, kafka_partition, kafka_offset, request_id, day, hour, minute, province_code,
       is_success, fee, duration_ms
FROM facts
"""

REJECTED_RECORDS_SQL = FACTS_CTE + """
SELECT topic, kafka_partition, kafka_offset, value, reason FROM outcomes WHERE outcome = 'rejected'
"""

HOURLY_PROVINCE_OVERVIEW_SQL = FACTS_CTE + """
SELECT r.hour, r.province_code, p.name, r.total, r.succ, r.total - r.succ AS fail, r.money, r.timer,
       r.succ / r.total AS success_rate,
       CASE WHEN r.succ = 0 THEN NULL ELSE r.timer / r.succ END AS avg_success_duration_ms
FROM (
    SELECT hour, province_code, sum(total)::BIGINT AS total, sum(succ)::BIGINT AS succ,
           sum(money)::DECIMAL(28, 2) AS money, sum(timer)::BIGINT AS timer
    FROM rollup GROUP BY hour, province_code
) r LEFT JOIN province_names p ON p.province_code = r.province_code
"""
