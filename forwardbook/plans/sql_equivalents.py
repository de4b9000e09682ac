"""DuckDB SQL equivalents of the load and snapshot jobs, used as reference queries in tests."""

from forwardbook.operators.sql_equivalents import FEEDS, REJECTED_ROWS
from forwardbook.sources.sql_equivalents import CONFORM_FEEDS

INITIAL_FACT_LOAD = f"""{FEEDS}
SELECT tenant_id, booking_month, bookings, coalesce(country_rows, 0) AS country_rows, coalesce(tag_rows, 0) AS tag_rows,
    coalesce(value, 0)::DECIMAL(28, 2) AS booking_value, coalesce(pax, 0)::BIGINT AS no_of_pax
FROM (SELECT tenant_id, strftime(booking_date, '%Y-%m') AS booking_month, count(*) AS bookings FROM live GROUP BY ALL)
LEFT JOIN (
    SELECT tenant_id, booking_month, count(*) AS country_rows, sum(booking_value) AS value, sum(no_of_pax) AS pax
    FROM country_facts GROUP BY ALL
) USING (tenant_id, booking_month)
LEFT JOIN (SELECT tenant_id, booking_month, count(*) AS tag_rows FROM tag_facts GROUP BY ALL)
    USING (tenant_id, booking_month)"""

RAW_FEED_LOAD = f"""
WITH readable AS (SELECT *, TIMESTAMPTZ '2026-01-01' AS modified_at FROM ({CONFORM_FEEDS}) WHERE bad_cells = 0),
header_feed AS (SELECT * EXCLUDE (feed, country_code, country_name, tag_name) FROM readable WHERE feed = 'header'),
country_feed AS (SELECT * EXCLUDE (feed) FROM readable WHERE feed = 'country'),
tag_feed AS (SELECT * EXCLUDE (feed) FROM readable WHERE feed = 'tag')
SELECT tenant_id, count(*) FILTER (kind = 'raw') AS rows_in,
    rows_in - count(*) FILTER (kind = 'readable') AS unreadable_rows,
    count(*) FILTER (kind = 'rejected') AS rejected_rows, count(*) FILTER (kind = 'booking') AS bookings,
    count(*) FILTER (kind = 'country') AS country_rows, count(*) FILTER (kind = 'tag') AS tag_rows,
    coalesce(sum(value), 0)::DECIMAL(28, 2) AS booking_value, coalesce(sum(pax), 0)::BIGINT AS no_of_pax
FROM (
    {FEEDS}
    SELECT tenant_id, 'country' AS kind, booking_value AS value, no_of_pax AS pax FROM country_facts
    UNION ALL SELECT tenant_id, 'tag', 0, 0 FROM tag_facts
    UNION ALL SELECT tenant_id, 'booking', 0, 0 FROM live
    UNION ALL SELECT tenant_id, 'rejected', 0, 0 FROM ({REJECTED_ROWS})
    UNION ALL SELECT tenant_id, 'readable', 0, 0 FROM readable
    UNION ALL SELECT tenant_id, 'raw', 0, 0 FROM raw_feed_rows
) GROUP BY tenant_id"""

SNAPSHOT_COUNTRY = f"{FEEDS} SELECT * FROM snapshot_a"

SNAPSHOT_COUNTRY_TAG = f"{FEEDS} SELECT * FROM snapshot_b"

SNAPSHOT_VIEWS = f"""{FEEDS}
SELECT scope, tenant_id, departure_fy, tour_type,
    sum(booking_value)::DECIMAL(28, 2) AS booking_value, sum(no_of_pax)::BIGINT AS no_of_pax
FROM (
    SELECT 'all' AS scope, * FROM snapshot_a
    UNION ALL BY NAME SELECT 'tag' AS scope, * FROM snapshot_b WHERE tag_name = 'Wildlife'
) WHERE snapshot_date = '2026-04-24' AND rdm <= 12 GROUP BY ALL"""

DATED_FOLDERS = """(
    SELECT *, CASE WHEN is_folder AND regexp_full_match(entry_name, 'SnapshotDate=[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND entry_name[14:17] <> '0000' THEN TRY_CAST(entry_name[14:] AS DATE) END AS snapshot_date
    FROM snapshot_folders
)"""

SNAPSHOT_INVENTORY = f"""
SELECT tenant_id, snapshot_date, bool_or(table_name = 'fact_bookingcountries_snapshot') AS has_a,
    bool_or(table_name = 'fact_bookingcountries_snapshot_country_tag') AS has_b
FROM {DATED_FOLDERS} WHERE has_data AND snapshot_date IS NOT NULL GROUP BY 1, 2 HAVING has_a OR has_b"""

MISSING_SNAPSHOT_DATES = f"""
SELECT tenant_id, snapshot_date, CASE WHEN has_a IS NULL THEN 'both' WHEN has_a THEN 'b' ELSE 'a' END AS missing,
    strftime(snapshot_date, '%m-%d') = '04-24' AS is_prior_year_date
FROM (
    SELECT tenant_id,
        unnest(generate_series(DATE '2021-04-24', DATE '2026-04-23', INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM tenants
) LEFT JOIN ({SNAPSHOT_INVENTORY}) USING (tenant_id, snapshot_date)
WHERE (has_a AND has_b) IS NOT true"""

RETENTION_PLAN = f"""
SELECT tenant_id, table_name, entry_name, snapshot_date,
    CASE WHEN snapshot_date IS NULL THEN 'ignore'
         WHEN year(snapshot_date) BETWEEN 2021 AND 2026 AND strftime(snapshot_date, '%m-%d') BETWEEN '03-25' AND '04-24'
             THEN 'keep' ELSE 'delete' END AS action
FROM {DATED_FOLDERS}"""
