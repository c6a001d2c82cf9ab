WITH runs AS (
    SELECT epoch_us(started_at) AS first, epoch_us(started_at) + execution_seconds * 1000000::BIGINT AS stop
    FROM job_runs WHERE execution_seconds > 0
), spells AS (
    SELECT day, greatest(first, day * 86400000000) AS first, least(stop, (day + 1) * 86400000000) AS stop
    FROM (SELECT *, unnest(generate_series(first // 86400000000, (stop - 1) // 86400000000)) AS day FROM runs)
), instants AS (
    SELECT day, moment, lead(moment) OVER (PARTITION BY day ORDER BY moment) - moment AS micros
    FROM (SELECT DISTINCT day, unnest([first, stop]) AS moment FROM spells)
), levels AS (
    SELECT day, moment, micros, count(*) AS active
    FROM instants JOIN spells USING (day) WHERE first <= moment AND moment < stop GROUP BY ALL
)
SELECT DATE '1970-01-01' + day::INT AS run_date, active_runs, max(active) AS peak_runs,
       make_timestamptz(first(moment ORDER BY active DESC, moment)) AS peak_at,
       sum(micros) / 1e6 AS busy_seconds, sum(micros * active) * 2 / 1e6 AS worker_seconds
FROM levels JOIN (SELECT day, count(*) AS active_runs FROM spells GROUP BY day) USING (day)
GROUP BY day, active_runs
