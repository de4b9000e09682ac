"""Reference implementations of the operators in plain DuckDB SQL over the input tables.

The queries favour readability over performance, and use the jobs' default arguments. The tests
compare each job with the query of the same name.
"""


def resolved_feeds_ctes(prefix: str = "", condition: str = "true") -> str:
    """Build the CTEs that derive both fact tables from the header rows matching ``condition``."""
    attributes = """
        l.booking_date, l.departure_date, l.tour_type, l.tour_generic_code,
        strftime(l.booking_date, '%Y-%m') AS booking_month, l.booking_fy,
        strftime(l.departure_date, '%Y-%m') AS departure_month, l.departure_fy"""
    return f"""
{prefix}versions AS (
    SELECT *,
        coalesce(booking_value, 0) = 0 AND coalesce(no_of_pax, 0) = 0 AS cancels,
        year(booking_date) - (month(booking_date) < 8)::INT AS booking_year,
        year(departure_date) - (month(departure_date) < 8)::INT AS departure_year,
        booking_year || '-' || (booking_year + 1) AS booking_fy,
        departure_year || '-' || (departure_year + 1) AS departure_fy
    FROM header_feed h
    WHERE enquiry_no > 0 AND booking_date IS NOT NULL AND coalesce(booking_value, 0) >= 0 AND ({condition})
    QUALIFY row_number() OVER (PARTITION BY tenant_id, enquiry_no, modified_at ORDER BY row_seq DESC) = 1
),
{prefix}latest AS (
    SELECT * FROM {prefix}versions WHERE cancels OR departure_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant_id, enquiry_no ORDER BY modified_at DESC) = 1
),
{prefix}live AS (SELECT * FROM {prefix}latest WHERE NOT cancels),
{prefix}country_facts AS (
    SELECT tenant_id, enquiry_no, c.country_code, c.country_name, c.booking_value, c.no_of_pax, {attributes}
    FROM {prefix}live l JOIN kept_countries c USING (tenant_id, enquiry_no, modified_at)
),
{prefix}tag_facts AS (
    SELECT tenant_id, enquiry_no, t.tag_name, t.booking_value, t.no_of_pax, {attributes}
    FROM {prefix}live l JOIN kept_tags t USING (tenant_id, enquiry_no, modified_at)
),
{prefix}tagged_facts AS (
    SELECT c.*, t.tag_name FROM {prefix}country_facts c JOIN {prefix}tag_facts t USING (tenant_id, enquiry_no)
)"""


def open_rows_sql(table: str, dates: list[str]) -> str:
    """Build a subquery that selects the rows of ``table`` open on each date, adding snapshot_date and rdm."""
    return f"""(
    SELECT f.*, snapshot_date, (date_diff('month', date_trunc('month', snapshot_date),
                                           date_trunc('month', departure_date)) + 1)::INT AS rdm
    FROM {table} f JOIN (SELECT unnest({dates}::DATE[]) AS snapshot_date)
        ON snapshot_date BETWEEN booking_date AND departure_date
    WHERE rdm <= 24
)"""


def snapshot_sql(table: str, dates: list[str], with_tag: bool = False) -> str:
    """Build a subquery that aggregates a fact table into snapshot rows."""
    return f"""(
    SELECT tenant_id, snapshot_date, booking_fy, departure_fy, rdm, tour_type, tour_generic_code,
        country_code, country_name, {"tag_name," if with_tag else ""}
        coalesce(sum(booking_value), 0)::DECIMAL(28, 2) AS booking_value,
        coalesce(sum(no_of_pax), 0)::BIGINT AS no_of_pax
    FROM {open_rows_sql(table, dates)} GROUP BY ALL
)"""


SIX_YEARS = [f"{year}-04-24" for year in range(2021, 2027)]
FACT_MARK = """coalesce(
    (SELECT max(last_run_datetime) FROM run_log r WHERE r.tenant_id = h.tenant_id AND process_name = 'fact'),
    TIMESTAMPTZ '1900-01-01 00:00:00+00')"""

FEEDS = f"""
WITH kept_countries AS (
    SELECT * FROM country_feed
    QUALIFY row_number() OVER (PARTITION BY tenant_id, enquiry_no, modified_at, country_code ORDER BY row_seq) = 1
),
kept_tags AS (
    SELECT * FROM tag_feed
    QUALIFY row_number() OVER (PARTITION BY tenant_id, enquiry_no, modified_at, tag_name ORDER BY row_seq) = 1
), {resolved_feeds_ctes()},
snapshot_a AS {snapshot_sql("country_facts", SIX_YEARS)},
snapshot_b AS {snapshot_sql("tagged_facts", SIX_YEARS, with_tag=True)},
two_years AS (SELECT *, year(snapshot_date) = 2026 AS is_current FROM snapshot_a WHERE year(snapshot_date) >= 2025),
two_years_by_tag AS (
    SELECT *, year(snapshot_date) = 2026 AS is_current FROM snapshot_b WHERE year(snapshot_date) >= 2025
)"""


def fingerprints_sql(versions_table: str) -> str:
    """Build a subquery that adds canonical_text and data_hash to a table of versions."""

    def serialize_row(columns: str) -> str:
        return " || '|' || ".join(
            f"coalesce({column}::VARCHAR, 'NULL')" for column in columns.split()
        )

    header_expr = serialize_row(
        "enquiry_no client_code tour_type tour_generic_code departure_date return_date enquiry_date"
        " converted_to_quote_date booking_date booking_value no_of_pax"
    )
    return f"""(
    SELECT v.*, {header_expr} || '|||' || coalesce(c.text, '') || '|||' || coalesce(t.text, '') AS canonical_text,
        sha256(canonical_text) AS data_hash, strftime(booking_date, '%Y-%m') AS booking_month
    FROM {versions_table} v
    LEFT JOIN (
        SELECT tenant_id, enquiry_no, modified_at,
            string_agg({serialize_row("enquiry_no country_code country_name booking_value no_of_pax")}, '||'
                       ORDER BY coalesce(country_code, 'NULL'), row_seq) AS text
        FROM kept_countries GROUP BY ALL
    ) c USING (tenant_id, enquiry_no, modified_at)
    LEFT JOIN (
        SELECT tenant_id, enquiry_no, modified_at,
            string_agg({serialize_row("enquiry_no tag_name booking_value no_of_pax")}, '||'
                       ORDER BY coalesce(tag_name, 'NULL'), row_seq) AS text
        FROM kept_tags GROUP BY ALL
    ) t USING (tenant_id, enquiry_no, modified_at)
)"""


OUTCOMES = f"""{FEEDS},
outcomes AS (
    SELECT *,
        CASE WHEN cancels AND stored.month IS NULL THEN 'skipped' WHEN cancels THEN 'E'
             WHEN departure_date IS NULL THEN 'errors' WHEN stored.month IS NULL THEN 'A'
             WHEN stored.hash = data_hash THEN 'B' WHEN stored.month = booking_month THEN 'C' ELSE 'D' END AS outcome
    FROM (
        SELECT *, last_value(CASE WHEN cancels THEN {{month: NULL, hash: NULL}}
                                  WHEN departure_date IS NOT NULL THEN {{month: booking_month, hash: data_hash}}
                             END IGNORE NULLS)
            OVER (PARTITION BY tenant_id, enquiry_no ORDER BY modified_at
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
        FROM {fingerprints_sql("versions")}
    )
)"""
OUTCOME_COUNTS = """
    count(*) FILTER (outcome = 'A') AS inserted, count(*) FILTER (outcome = 'B') AS unchanged,
    count(*) FILTER (outcome = 'C') AS replaced, count(*) FILTER (outcome = 'D') AS moved,
    count(*) FILTER (outcome = 'E') AS deleted, count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'errors') AS errors"""

HEADER = """client_code, tour_type, tour_generic_code, departure_date, return_date, enquiry_date,
    converted_to_quote_date, booking_date, booking_value, no_of_pax"""
BOTH_VALUES = """
    coalesce(sum(booking_value) FILTER (is_current), 0)::DECIMAL(28, 2) AS current_value,
    coalesce(sum(booking_value) FILTER (NOT is_current), 0)::DECIMAL(28, 2) AS prior_value"""
BOTH_PAX = """
    coalesce(sum(no_of_pax) FILTER (is_current), 0)::BIGINT AS current_pax,
    coalesce(sum(no_of_pax) FILTER (NOT is_current), 0)::BIGINT AS prior_pax"""
VARIANCE_PCT = "(current_value - prior_value)::DOUBLE / nullif(prior_value, 0)::DOUBLE * 100 AS variance_pct"
VARIANCES = (
    f"(current_value - prior_value)::DECIMAL(28, 2) AS variance_value, {VARIANCE_PCT}"
)

# Validation

VALIDATE_HEADERS = """
SELECT row_seq, tenant_id, enquiry_no,
    CASE WHEN fault IS NOT NULL THEN fault
         WHEN row_seq < max(row_seq) FILTER (fault IS NULL) OVER (PARTITION BY tenant_id, enquiry_no, modified_at)
             THEN 'superseded'
         WHEN coalesce(booking_value, 0) = 0 AND coalesce(no_of_pax, 0) = 0 THEN 'cancellation'
         WHEN departure_date IS NULL THEN 'no_departure' ELSE 'ok' END AS status
FROM (
    SELECT *, CASE WHEN coalesce(enquiry_no, 0) <= 0 THEN 'bad_key' WHEN booking_date IS NULL THEN 'unconverted'
                   WHEN booking_value < 0 THEN 'negative_value' END AS fault
    FROM header_feed
)"""

CHECKED_ROWS = f"""{FEEDS},
child_rows AS (
    SELECT 'country' AS feed, row_seq, tenant_id, enquiry_no, modified_at, country_code AS item FROM country_feed
    UNION ALL SELECT 'tag', row_seq, tenant_id, enquiry_no, modified_at, tag_name FROM tag_feed
),
checked AS (
    SELECT 'header' AS feed, s.row_seq, s.tenant_id, s.enquiry_no, modified_at, status
    FROM ({VALIDATE_HEADERS}) s JOIN header_feed USING (row_seq)
    UNION ALL
    SELECT feed, c.row_seq, tenant_id, enquiry_no, modified_at,
        CASE WHEN v.row_seq IS NULL THEN 'orphan'
             WHEN c.row_seq > min(c.row_seq) OVER (PARTITION BY feed, tenant_id, enquiry_no, modified_at, item)
                 THEN 'duplicate_' || feed ELSE 'ok' END
    FROM child_rows c LEFT JOIN versions v USING (tenant_id, enquiry_no, modified_at)
)"""

REJECTED_ROWS = f"""{CHECKED_ROWS}
SELECT * RENAME (status AS reason) FROM checked
WHERE status IN ('bad_key', 'negative_value', 'no_departure', 'duplicate_country', 'duplicate_tag')"""

VALIDATION_COUNTS = f"""{CHECKED_ROWS}
SELECT tenant_id, feed, count(status) AS rows_in,
    count(*) FILTER (status IN ('ok', 'superseded', 'cancellation', 'no_departure')) AS rows_valid,
    count(*) FILTER (status IN ('bad_key', 'negative_value', 'duplicate_country', 'duplicate_tag')) AS rows_rejected,
    count(*) FILTER (status IN ('unconverted', 'orphan')) AS rows_dropped
FROM (SELECT DISTINCT tenant_id, unnest(['header', 'country', 'tag']) AS feed FROM checked)
LEFT JOIN checked USING (tenant_id, feed) GROUP BY ALL"""

LATE_ARRIVALS = """
SELECT tenant_id, strftime(make_timestamp(epoch_us(modified_at)), '%Y-%m') AS change_month, count(*) AS rows_in,
    count(*) FILTER (hours > 0) AS late_rows, count(*) FILTER (hours > 24) AS over_a_day,
    count(*) FILTER (hours > 168) AS over_a_week, max(hours) AS longest_delay_hours
FROM (
    SELECT *, max(epoch_us(modified_at)) OVER (PARTITION BY tenant_id ORDER BY row_seq) AS newest,
        (newest - epoch_us(modified_at)) / 3600e6 AS hours
    FROM header_feed
) GROUP BY 1, 2"""

# Bookings

CURRENT_BOOKINGS = (
    f"{FEEDS} SELECT tenant_id, enquiry_no, modified_at, {HEADER} FROM live"
)

ASSEMBLE_BOOKINGS = f"""{FEEDS}
SELECT tenant_id, enquiry_no, modified_at, {HEADER}, coalesce(countries, []) AS countries, coalesce(tags, []) AS tags
FROM versions
LEFT JOIN (
    SELECT tenant_id, enquiry_no, modified_at,
        list(struct_pack(country_code, country_name, booking_value, no_of_pax)
             ORDER BY country_code NULLS FIRST) AS countries
    FROM kept_countries GROUP BY ALL
) USING (tenant_id, enquiry_no, modified_at)
LEFT JOIN (
    SELECT tenant_id, enquiry_no, modified_at,
        list(struct_pack(tag_name, booking_value, no_of_pax) ORDER BY tag_name NULLS FIRST) AS tags
    FROM kept_tags GROUP BY ALL
) USING (tenant_id, enquiry_no, modified_at)"""

BOOKING_FINGERPRINT = f"""{FEEDS}
SELECT tenant_id, enquiry_no, modified_at, canonical_text, data_hash FROM {fingerprints_sql("versions")}"""

FACT_COUNTRIES = f"{FEEDS} SELECT * FROM country_facts"

FACT_TAGS = f"{FEEDS} SELECT * FROM tag_facts"

SPLIT_AUDIT = f"""{FEEDS},
compared AS (
    SELECT tenant_id, enquiry_no, coalesce(l.booking_value, 0) AS header_value, count(c.booking_date) AS countries,
        coalesce(sum(c.booking_value), 0)::DECIMAL(28, 2) AS country_value
    FROM live l LEFT JOIN country_facts c USING (tenant_id, enquiry_no) GROUP BY ALL
),
findings AS (
    SELECT tenant_id, enquiry_no, 'no_countries' AS finding FROM compared WHERE countries = 0
    UNION SELECT tenant_id, enquiry_no, 'country_value' FROM compared
        WHERE countries > 0 AND country_value <> header_value
    UNION SELECT tenant_id, enquiry_no, 'country_pax' FROM live l JOIN country_facts c USING (tenant_id, enquiry_no)
        WHERE coalesce(l.no_of_pax, 0) <> coalesce(c.no_of_pax, 0)
    UNION SELECT tenant_id, enquiry_no, 'tag_value' FROM live l JOIN tag_facts t USING (tenant_id, enquiry_no)
        WHERE coalesce(l.booking_value, 0) <> coalesce(t.booking_value, 0)
    UNION SELECT tenant_id, enquiry_no, 'tag_pax' FROM live l JOIN tag_facts t USING (tenant_id, enquiry_no)
        WHERE coalesce(l.no_of_pax, 0) <> coalesce(t.no_of_pax, 0)
)
SELECT tenant_id, enquiry_no, finding, header_value, country_value
FROM findings JOIN compared USING (tenant_id, enquiry_no)"""

COUNTRY_NAME_HISTORY = f"""{FEEDS}
SELECT tenant_id, country_code, country_name, count(*) AS versions,
    min(modified_at) AS first_seen, max(modified_at) AS last_seen,
    row_number() OVER (PARTITION BY tenant_id, country_code ORDER BY last_seen DESC, country_name DESC) = 1 AS is_latest
FROM kept_countries SEMI JOIN versions USING (tenant_id, enquiry_no, modified_at)
WHERE country_code IS NOT NULL AND country_name IS NOT NULL GROUP BY 1, 2, 3"""

# Changes

CLASSIFY_CHANGES = f"""{OUTCOMES}
SELECT tenant_id, enquiry_no, modified_at, outcome, booking_month, stored.month AS stored_month FROM outcomes"""

CHANGE_COUNTS = f"""{OUTCOMES}
SELECT tenant_id, make_timestamp(epoch_us(modified_at))::DATE AS change_date, {OUTCOME_COUNTS}
FROM outcomes GROUP BY ALL"""

BOOKING_HISTORY = f"""{OUTCOMES}
SELECT tenant_id, enquiry_no, modified_at AS valid_from, lead(modified_at) OVER history AS valid_to,
    outcome AS opened_by, lead(outcome) OVER history AS closed_by,
    booking_date, departure_date, booking_value, no_of_pax
FROM outcomes WHERE outcome IN ('A', 'C', 'D', 'E')
WINDOW history AS (PARTITION BY tenant_id, enquiry_no ORDER BY modified_at)
QUALIFY outcome <> 'E'"""

AMENDMENT_FIELDS = f"""{OUTCOMES},
numbered AS (
    SELECT b.* REPLACE ([c.country_code FOR c IN countries] AS countries, [t.tag_name FOR t IN tags] AS tags), outcome,
        row_number() OVER (PARTITION BY tenant_id, enquiry_no ORDER BY modified_at) AS n
    FROM ({ASSEMBLE_BOOKINGS}) b JOIN outcomes USING (tenant_id, enquiry_no, modified_at)
    WHERE outcome IN ('A', 'C', 'D')
),
differences AS (
    SELECT b.tenant_id, b.enquiry_no, strftime(make_timestamp(epoch_us(b.modified_at)), '%Y-%m') AS change_month,
        unnest([{
    ", ".join(
        f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
        for name in [*HEADER.replace(",", " ").split(), "countries", "tags"]
    )
}]) AS field_name
    FROM numbered a JOIN numbered b ON a.tenant_id = b.tenant_id AND a.enquiry_no = b.enquiry_no AND a.n + 1 = b.n
    WHERE b.outcome <> 'A'
)
SELECT tenant_id, change_month, field_name, count(*) AS amendments, count(DISTINCT enquiry_no) AS bookings
FROM differences WHERE field_name IS NOT NULL GROUP BY ALL"""

TOUCHED_PARTITIONS = f"""{FEEDS}, {resolved_feeds_ctes("old_", f"modified_at < {FACT_MARK}")},
pairs AS (
    SELECT tenant_id, o.booking_month AS old_month, n.booking_month AS new_month, o.data_hash <> n.data_hash AS differs
    FROM {fingerprints_sql("old_live")} o FULL JOIN {fingerprints_sql("live")} n USING (tenant_id, enquiry_no)
)
SELECT tenant_id, booking_month,
    count(*) FILTER (old_month IS NULL) AS inserted,
    count(*) FILTER (old_month = new_month AND differs) AS replaced,
    count(*) FILTER (old_month <> booking_month) AS moved_in,
    count(*) FILTER (new_month <> booking_month) AS moved_out,
    count(*) FILTER (new_month IS NULL) AS deleted,
    count(*) FILTER (new_month = booking_month) AS bookings_after, bookings_after = 0 AS emptied
FROM (SELECT *, unnest(list_distinct([old_month, new_month])) AS booking_month FROM pairs)
GROUP BY 1, 2 HAVING inserted + replaced + moved_in + moved_out + deleted > 0"""

# Positions

OPEN_BOOKINGS = f"""{FEEDS}
SELECT tenant_id, enquiry_no, country_code, rdm, booking_date, departure_date, tour_type, tour_generic_code,
    booking_value, no_of_pax
FROM {open_rows_sql("country_facts", ["2026-04-24"])}"""

OPEN_DAYS = """(
    SELECT *, ((year(departure_date) - year(day)) * 12 + month(departure_date) - month(day) + 1)::INT AS rdm
    FROM country_facts
    JOIN (SELECT unnest(generate_series(DATE '2021-04-24', DATE '2026-04-24', INTERVAL 1 DAY))::DATE AS day)
        ON day BETWEEN booking_date AND departure_date
    WHERE rdm <= 24
)"""

OPEN_BOOK_HISTORY = f"""{FEEDS}
SELECT tenant_id, day AS snapshot_date, rdm, count(DISTINCT enquiry_no) AS bookings,
    coalesce(sum(booking_value), 0)::DECIMAL(28, 2) AS booking_value, coalesce(sum(no_of_pax), 0)::BIGINT AS no_of_pax
FROM {OPEN_DAYS} GROUP BY ALL"""


def as_of_facts_ctes(days: list[str]) -> str:
    """Build the CTEs ending in ``known``, which holds the point-in-time open facts for each day."""
    feed_ctes = [
        resolved_feeds_ctes(
            f"known{i}_",
            f"modified_at < TIMESTAMPTZ '{day} 00:00:00+00' + INTERVAL 24 HOUR",
        )
        for i, day in enumerate(days)
    ]
    queries = [
        f"SELECT * FROM {open_rows_sql(f'known{i}_country_facts', [day])}"
        for i, day in enumerate(days)
    ]
    return f"{', '.join(feed_ctes)}, known AS ({' UNION ALL '.join(queries)})"


SNAPSHOT_RESTATEMENT = f"""{FEEDS}, {as_of_facts_ctes(SIX_YEARS[:-1])}
SELECT tenant_id, snapshot_date, rdm,
    coalesce(sum(booking_value) FILTER (is_known), 0)::DECIMAL(28, 2) AS known_value,
    coalesce(sum(booking_value) FILTER (NOT is_known), 0)::DECIMAL(28, 2) AS rebuilt_value,
    (rebuilt_value - known_value)::DECIMAL(28, 2) AS restated_by,
    count(DISTINCT enquiry_no) FILTER (is_known) AS known_bookings,
    count(DISTINCT enquiry_no) FILTER (NOT is_known) AS rebuilt_bookings
FROM (SELECT *, true AS is_known FROM known UNION ALL SELECT *, false FROM {open_rows_sql("country_facts", SIX_YEARS[:-1])})
GROUP BY 1, 2, 3"""

POSITION_MOVEMENT = f"""{FEEDS}, {as_of_facts_ctes(["2026-03-25", "2026-04-24"])},
opening AS (
    SELECT tenant_id, enquiry_no, coalesce(sum(c.booking_value), 0) AS opening
    FROM {open_rows_sql("known0_live", ["2026-03-25"])} LEFT JOIN known0_country_facts c USING (tenant_id, enquiry_no)
    GROUP BY ALL
),
closing AS (
    SELECT tenant_id, enquiry_no, coalesce(sum(c.booking_value), 0) AS closing
    FROM {open_rows_sql("known1_live", ["2026-04-24"])} LEFT JOIN known1_country_facts c USING (tenant_id, enquiry_no)
    GROUP BY ALL
)
SELECT tenant_id,
    CASE WHEN opening.opening IS NULL THEN 'added' WHEN opening.opening <> closing.closing THEN 'amended'
         WHEN closing.closing IS NOT NULL THEN 'unchanged' WHEN l.row_seq IS NULL THEN 'cancelled'
         WHEN l.departure_date < DATE '2026-04-24' THEN 'departed' ELSE 'deferred' END AS movement,
    count(*) AS bookings, coalesce(sum(opening.opening), 0)::DECIMAL(28, 2) AS opening_value,
    coalesce(sum(closing.closing), 0)::DECIMAL(28, 2) AS closing_value,
    (closing_value - opening_value)::DECIMAL(28, 2) AS net_change
FROM opening FULL JOIN closing USING (tenant_id, enquiry_no) LEFT JOIN known1_live l USING (tenant_id, enquiry_no)
GROUP BY 1, 2"""

BOOKING_PACE = f"""{FEEDS},
curves AS (
    SELECT tenant_id, departure_month, date_trunc('month', departure_date) AS month, months_out::INT AS months_out,
        coalesce(sum(booking_value) FILTER (months_out <= greatest(1, lead_months)), 0)::DECIMAL(28, 2) AS booked_value,
        sum(booking_value) AS total
    FROM (
        SELECT *, unnest(range(1, 25)) AS months_out,
            date_diff('month', date_trunc('month', booking_date), date_trunc('month', departure_date)) + 1
                AS lead_months
        FROM country_facts
    ) GROUP BY ALL
)
SELECT c.tenant_id, c.departure_month, c.months_out, c.booked_value,
    c.booked_value::DOUBLE / nullif(c.total, 0)::DOUBLE * 100 AS booked_pct,
    coalesce(p.booked_value, 0) AS prior_booked_value
FROM curves c LEFT JOIN curves p
    ON p.tenant_id = c.tenant_id AND p.months_out = c.months_out AND p.month + INTERVAL 1 YEAR = c.month"""

TAG_OVERLAP = f"""{FEEDS},
tagged AS (
    SELECT tenant_id, enquiry_no, tag_name, coalesce(sum(booking_value), 0) AS booking_value,
        count(*) OVER (PARTITION BY tenant_id, tag_name) AS with_tag
    FROM {open_rows_sql("tagged_facts", ["2026-04-24"])} GROUP BY 1, 2, 3
)
SELECT tenant_id, a.tag_name AS tag_a, b.tag_name AS tag_b, count(*) AS shared_bookings,
    sum(a.booking_value)::DECIMAL(28, 2) AS shared_value,
    count(*) / (max(a.with_tag + b.with_tag) - count(*)) AS jaccard
FROM tagged a JOIN tagged b USING (tenant_id, enquiry_no) WHERE a.tag_name < b.tag_name GROUP BY 1, 2, 3"""

# Reports


def grid_sql(source: str, group_keys: str, measure: str = "booking_value") -> str:
    """Build a query that pivots ``source`` by rdm into the four-row year-over-year grid."""
    month_columns = ", ".join(
        f"coalesce(max(figure) FILTER (rdm = {rdm}), CASE WHEN row_order < 4 THEN 0 END) AS rdm_{rdm}"
        for rdm in range(1, 25)
    )
    return f"""
SELECT {group_keys}, row_order, row_label, {month_columns}
FROM (
    SELECT {group_keys}, rdm, unnest([1, 2, 3, 4]) AS row_order,
        unnest(['2026-04-24', '2025-04-24', 'Variance £', 'Variance %']) AS row_label,
        unnest([c::DOUBLE, p::DOUBLE, (c - p)::DOUBLE, (c - p)::DOUBLE / nullif(p, 0)::DOUBLE * 100]) AS figure
    FROM (
        SELECT {group_keys}, rdm, coalesce(sum({measure}) FILTER (is_current), 0) AS c,
            coalesce(sum({measure}) FILTER (NOT is_current), 0) AS p
        FROM {source} GROUP BY ALL
    )
) GROUP BY {group_keys}, row_order, row_label"""


def country_ranks_sql(source: str) -> str:
    """Build a subquery that ranks each tenant's countries in ``source`` by total booking value."""
    return f"""(
    SELECT tenant_id,
        row_number() OVER (PARTITION BY tenant_id ORDER BY sum(booking_value) DESC, country_code NULLS FIRST)::INT
            AS country_rank,
        country_code, coalesce(max(country_name) FILTER (is_current), max(country_name)) AS country_name, {BOTH_VALUES},
        sum(booking_value)::DECIMAL(28, 2) AS combined_value
    FROM {source} GROUP BY tenant_id, country_code
)"""


def country_grid_sql(source: str) -> str:
    """Build the grid query for the top ten countries in ``source``, grouping the rest as 'Others'."""
    labelled_rows = f"""(
    SELECT s.tenant_id, least(country_rank, 11) AS country_rank, rdm, is_current, booking_value,
        CASE WHEN country_rank <= 10 THEN r.country_code ELSE 'OTH' END AS country_code,
        CASE WHEN country_rank <= 10 THEN r.country_name ELSE 'Others' END AS country_name
    FROM {source} s JOIN {country_ranks_sql(source)} r
        ON r.tenant_id = s.tenant_id AND r.country_code IS NOT DISTINCT FROM s.country_code
)"""
    return f"""
SELECT tenant_id, country_rank, row_order, * EXCLUDE (tenant_id, country_rank, row_order)
FROM ({grid_sql(labelled_rows, "tenant_id, country_rank, country_code, country_name")})"""


WILDLIFE = "(SELECT * FROM two_years_by_tag WHERE tag_name = 'Wildlife')"
CORE_MARKETS = (
    "tour_type IN ('Escorted', 'Tailored') AND country_code IN ('XVE', 'XAS', 'XBR')"
)

YOY_OVERALL = FEEDS + grid_sql("two_years", "tenant_id")

YOY_FOR_TAG = FEEDS + grid_sql(WILDLIFE, "tenant_id")

YOY_FILTERED_PAX = f"""{FEEDS}
SELECT * EXCLUDE (row_label)
FROM ({grid_sql(f"(SELECT * FROM two_years WHERE {CORE_MARKETS})", "tenant_id", "no_of_pax")})"""

YOY_BY_COUNTRY = FEEDS + country_grid_sql("two_years")

YOY_BY_COUNTRY_FOR_TAG = FEEDS + country_grid_sql(WILDLIFE)

TOP_COUNTRIES = (
    f"{FEEDS} SELECT * FROM {country_ranks_sql('two_years')} WHERE country_rank <= 10"
)

YOY_MULTI_YEAR = f"""{FEEDS},
cells AS (
    SELECT tenant_id, snapshot_date, rdm::INT AS rdm, coalesce(sum(booking_value), 0)::DECIMAL(28, 2) AS current_value,
        coalesce(sum(no_of_pax), 0)::BIGINT AS no_of_pax,
        lag(current_value) OVER (PARTITION BY tenant_id, rdm ORDER BY snapshot_date) AS prior_value
    FROM (
        SELECT *, unnest(range(1, 25)) AS rdm
        FROM (SELECT DISTINCT tenant_id, unnest({SIX_YEARS}::DATE[]) AS snapshot_date FROM snapshot_a)
    ) LEFT JOIN snapshot_a USING (tenant_id, snapshot_date, rdm)
    GROUP BY tenant_id, snapshot_date, rdm
)
SELECT tenant_id, snapshot_date, rdm, current_value AS booking_value, no_of_pax, {VARIANCES} FROM cells"""

YOY_SHORTFALL = f"""{FEEDS}
SELECT tenant_id, country_code, rdm, strftime(DATE '2026-03-01' + to_months(rdm), '%Y-%m') AS departure_month,
    {BOTH_VALUES}, {VARIANCE_PCT}
FROM two_years GROUP BY 1, 2, 3 HAVING prior_value > 0 AND current_value < 0.9 * prior_value"""

YOY_PRICE_VOLUME = f"""{FEEDS}
SELECT tenant_id, country_code, {BOTH_VALUES}, {BOTH_PAX}, {VARIANCES},
    CASE WHEN least(current_pax, prior_pax) > 0 THEN (current_pax - prior_pax) / prior_pax * prior_value::DOUBLE
         ELSE variance_value::DOUBLE END AS volume_effect,
    variance_value::DOUBLE - volume_effect AS price_effect
FROM two_years GROUP BY 1, 2"""

YOY_BY_TOUR = f"""{FEEDS}
SELECT tenant_id, level, CASE WHEN level <> 'tenant' THEN tour_type END AS tour_type,
    CASE WHEN level = 'tour' THEN tour_generic_code END AS tour_generic_code, {BOTH_VALUES}, {VARIANCES}
FROM (SELECT *, unnest(['tour', 'tour_type', 'tenant']) AS level FROM two_years WHERE rdm <= 12) GROUP BY 1, 2, 3, 4"""

YOY_BY_FINANCIAL_YEAR = f"""{FEEDS}
SELECT tenant_id, (booking_fy[:4]::INT - year(snapshot_date) + 1)::INT AS booking_fy_offset,
    (departure_fy[:4]::INT - year(snapshot_date) + 1)::INT AS departure_fy_offset, {BOTH_VALUES}, {VARIANCES}
FROM two_years GROUP BY 1, 2, 3"""

TAG_BREAKDOWN = f"""{FEEDS}
SELECT tenant_id, tag_name, {BOTH_VALUES}, {BOTH_PAX}, {VARIANCE_PCT} FROM two_years_by_tag GROUP BY 1, 2"""

YOY_ANY_TAGS = f"""{FEEDS}
SELECT tenant_id, rdm, count(DISTINCT enquiry_no) FILTER (is_current) AS current_count,
    count(DISTINCT enquiry_no) FILTER (NOT is_current) AS prior_count, {BOTH_VALUES}, {VARIANCES}
FROM (SELECT *, year(snapshot_date) = 2026 AS is_current FROM {open_rows_sql("country_facts", SIX_YEARS[-2:])})
SEMI JOIN (FROM tag_facts WHERE tag_name IN ('Wildlife', 'Walking', 'Honeymoon')) USING (tenant_id, enquiry_no)
GROUP BY 1, 2"""

BY_BOOKING_MONTH = f"""
SELECT tenant_id, date_diff('month', july, date_trunc('month', booking_date))::INT AS booking_month_no,
    date_diff('month', july, date_trunc('month', departure_date))::INT AS departure_month_no,
    {BOTH_VALUES}, {BOTH_PAX}, {VARIANCES}
FROM (
    SELECT *, booking_date >= '2025-08-01' AS is_current, make_date(2024 + is_current::INT, 7, 1) AS july FROM chosen
    WHERE booking_date BETWEEN '2025-08-01' AND '2026-04-24' OR booking_date BETWEEN '2024-08-01' AND '2025-04-24'
) GROUP BY 1, 2, 3"""

YOY_BY_BOOKING_MONTH = f"{FEEDS}, chosen AS (FROM country_facts) {BY_BOOKING_MONTH}"

YOY_BOOKING_MONTH_FILTERED = f"""{FEEDS},
chosen AS (
    FROM country_facts
    SEMI JOIN (FROM tag_facts WHERE tag_name IN ('Wildlife', 'Walking')) USING (tenant_id, enquiry_no)
    WHERE {CORE_MARKETS}
) {BY_BOOKING_MONTH}"""

YOY_WINDOW_TREND = f"""{FEEDS}
SELECT tenant_id, country_code, make_date(2026, month(day), day(day)) AS snapshot_date, {BOTH_VALUES}, {VARIANCES}
FROM (SELECT *, year(day) = 2026 AS is_current FROM {OPEN_DAYS})
WHERE day BETWEEN '2026-03-25' AND '2026-04-24' OR day BETWEEN '2025-03-25' AND '2025-04-24' GROUP BY 1, 2, 3"""

YOY_AS_KNOWN = f"""{FEEDS}, {as_of_facts_ctes(SIX_YEARS[-2:])}
SELECT tenant_id, country_code, rdm, {BOTH_VALUES}, {VARIANCES}
FROM (SELECT *, year(snapshot_date) = 2026 AS is_current FROM known) GROUP BY 1, 2, 3"""

YOY_REPORT_REQUESTS = f"""{FEEDS},
requests AS (
    SELECT DISTINCT request_id, tenant_id, tour_type, tour_generic_code, country_code,
        coalesce(snapshot_date, DATE '2026-04-24') AS day, coalesce(measure_name, 'value') AS measure,
        coalesce(months_ahead, 24) AS months, list_sort(list_distinct(tag_names)) AS tags,
        CASE WHEN tenant_id IS NULL OR measure NOT IN ('value', 'pax') OR months NOT BETWEEN 1 AND 24 THEN 'invalid'
             WHEN len(tags) > 1 THEN 'several_tags' ELSE 'ok' END AS status
    FROM report_requests
),
totals AS (
    SELECT request_id, is_current, sum(CASE WHEN measure = 'pax' THEN no_of_pax ELSE booking_value END) AS booking_value
    FROM (
        SELECT *, unnest([true, false]) AS is_current, unnest([day, (day - INTERVAL 1 YEAR)::DATE]) AS seen
        FROM requests
    ) r
    JOIN (SELECT *, NULL AS tag_name FROM country_facts UNION ALL FROM tagged_facts WHERE tag_name IS NOT NULL) f
        ON f.tenant_id = r.tenant_id AND f.tag_name IS NOT DISTINCT FROM r.tags[1]
    WHERE seen BETWEEN booking_date AND departure_date
        AND date_diff('month', date_trunc('month', seen), date_trunc('month', departure_date)) < months
        AND (r.tour_type IS NULL OR r.tour_type = f.tour_type)
        AND (r.tour_generic_code IS NULL OR r.tour_generic_code = f.tour_generic_code)
        AND (r.country_code IS NULL OR r.country_code = f.country_code)
    GROUP BY ALL
)
SELECT request_id, status, CASE WHEN status = 'ok' THEN current_value END AS current_total,
    CASE WHEN status = 'ok' THEN prior_value END AS prior_total,
    CASE WHEN status = 'ok' THEN variance_pct END AS variance_pct
FROM (
    SELECT request_id, status, {BOTH_VALUES}, {VARIANCE_PCT}
    FROM requests LEFT JOIN totals USING (request_id) GROUP BY 1, 2
)"""

# Insights and models

ENQUIRY_FUNNEL = f"""{FEEDS}
SELECT tenant_id, strftime(e.enquiry_date, '%Y-%m') AS enquiry_month, count(*) AS enquiries,
    count(e.converted_to_quote_date) AS quoted, count(e.booking_date) AS booked, count(l.row_seq) AS live,
    booked / enquiries * 100 AS conversion_pct, avg(e.booking_date - e.enquiry_date) AS mean_days_to_book
FROM (
    FROM header_feed WHERE enquiry_no > 0
    QUALIFY row_number() OVER (PARTITION BY tenant_id, enquiry_no ORDER BY modified_at DESC, row_seq DESC) = 1
) e LEFT JOIN live l USING (tenant_id, enquiry_no) GROUP BY 1, 2"""

CANCELLATION_RATES = f"""{FEEDS}
SELECT tenant_id, b.booking_fy, b.tour_type, count(*) AS bookings, count(*) FILTER (l.cancels) AS cancelled,
    coalesce(sum(b.booking_value) FILTER (l.cancels), 0)::DECIMAL(28, 2) AS lost_value,
    cancelled / bookings * 100 AS cancelled_pct
FROM (
    FROM versions WHERE NOT cancels AND departure_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant_id, enquiry_no ORDER BY modified_at DESC) = 1
) b JOIN latest l USING (tenant_id, enquiry_no) GROUP BY 1, 2, 3"""

YOY_CLIENT_RETENTION = f"""{FEEDS},
open_rows AS (
    SELECT tenant_id, client_code, f.booking_value, year(snapshot_date) = 2026 AS is_current
    FROM {open_rows_sql("country_facts", SIX_YEARS[-2:])} f JOIN live USING (tenant_id, enquiry_no)
)
SELECT tenant_id, segment, count(DISTINCT client_code) AS clients, {BOTH_VALUES}, {VARIANCES}
FROM (
    SELECT *, CASE WHEN client_code IS NULL THEN 'unknown' WHEN bool_and(is_current) OVER client THEN 'new'
                   WHEN bool_or(is_current) OVER client THEN 'retained' ELSE 'lost' END AS segment
    FROM open_rows WINDOW client AS (PARTITION BY tenant_id, client_code)
) GROUP BY 1, 2"""


def forecast_ctes(year: int) -> str:
    """Build the CTEs ending in ``forecast``, which holds the forecast as of 24 April of ``year``."""
    return f"""
points AS (
    SELECT tenant_id, country_code, year(day) = {year} AS is_current, day,
        (date_diff('month', date_trunc('month', day), date_trunc('month', departure_date)) + 1)::INT AS rdm,
        bool_or(booking_date <= day) AS is_open, coalesce(sum(booking_value) FILTER (booking_date <= day), 0) AS x,
        coalesce(sum(booking_value), 0)::DOUBLE AS y
    FROM country_facts JOIN (SELECT make_date({year} - range, 4, 24) AS day FROM range(6)) ON departure_date >= day
    WHERE rdm <= 12 GROUP BY ALL
),
slopes AS (
    SELECT tenant_id, rdm, count(*) AS training_points, sum(x::DOUBLE * y) / sum(x::DOUBLE * x::DOUBLE) AS slope
    FROM points WHERE NOT is_current AND x <> 0 GROUP BY ALL
),
forecast AS (
    SELECT tenant_id, country_code, rdm, x::DECIMAL(28, 2) AS current_value,
        coalesce(training_points, 0) AS training_points, coalesce(slope, 1) AS pickup_factor,
        x::DOUBLE * pickup_factor AS forecast_value, y, is_open
    FROM points LEFT JOIN slopes USING (tenant_id, rdm) WHERE is_current
)"""


FINAL_VALUE_FORECAST = f"{FEEDS}, {forecast_ctes(2026)} SELECT * EXCLUDE (y, is_open) FROM forecast WHERE is_open"

FORECAST_BACKTEST = f"""{FEEDS}, {forecast_ctes(2025)}
SELECT tenant_id, rdm, sum(forecast_value) AS forecast_value, sum(y) AS final_value,
    sum(abs(forecast_value - y)) / nullif(sum(abs(y)), 0) * 100 AS forecast_error_pct,
    sum(abs(current_value - y)) / nullif(sum(abs(y)), 0) * 100 AS no_pickup_error_pct
FROM forecast GROUP BY 1, 2"""
