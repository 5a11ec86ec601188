"""Oracle SQL (DuckDB dialect) stating what each fixed-result job returns.

The statements read the export tables as views named after them
(``app_snapshots``, ``export_batches``, ``export_files``,
``threshold_pairs``) and are used by the test-suite as an independent
second implementation: the Spark jobs must return the same rows.  They are
written for clarity, not speed, and the cleaning rules are stated once in
the ``CLEAN_CATALOG`` CTE below.
"""

from __future__ import annotations

from storelens.schema import NUMERIC_COLUMNS

# White space as Unicode defines it: ASCII controls 9-13, NEL and every
# separator (spaces, line and paragraph separators).
_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Accepted release-date forms: full-match pattern and DuckDB strptime format.
_DATE_FORMS = [
    (r"[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}", "%b %d, %Y"),
    (r"[A-Z][a-z]+ [0-9]{1,2}, [0-9]{4}", "%B %d, %Y"),
    (r"[A-Z][a-z]{2} [0-9]{4}", "%b %Y"),
    (r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
    (r"[0-9]{1,2} [A-Z][a-z]{2}, [0-9]{4}", "%d %b, %Y"),
    (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    (r"[0-9]{4}", "%Y"),
]


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str) -> str:
    t = _trim(x)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND NOT isinf({v}) THEN {v} END)"


def _date(x: str) -> str:
    t = _trim(x)
    parts = [
        f"CASE WHEN regexp_full_match({t}, '{rx}') THEN CAST(try_strptime({t}, '{fmt}') AS DATE) END"
        for rx, fmt in _DATE_FORMS
    ]
    return "coalesce(" + ", ".join(parts) + ")"


def _owners_mid(x: str) -> str:
    s = f"replace({x}, ',', '')"
    a, b = f"split_part({s}, ' - ', 1)", f"split_part({s}, ' - ', 2)"
    return (
        f"(CASE WHEN regexp_full_match({a}, '[0-9]+') AND regexp_full_match({b}, '[0-9]+') "
        f"THEN (CAST({a} AS DOUBLE) + CAST({b} AS DOUBLE)) / 2 END)"
    )


def _strip_pseudo(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, ',?Early Access', '', 'g'), ',?Free To Play', '', 'g')"


def _labels(x: str) -> str:
    parts = f"string_split(coalesce({x}, ''), ',')"
    return (
        f"list_sort(list_distinct(list_filter(list_transform({parts}, lambda p: {_trim('p')}), "
        "lambda p: length(p) > 0)))"
    )


def _clipped(n: str, d: str, lo: float, hi: float) -> str:
    return (
        f"(CASE WHEN {n} IS NULL OR {d} IS NULL THEN NULL "
        f"WHEN {d} = 0 THEN (CASE WHEN {n} > 0 THEN {hi} WHEN {n} < 0 THEN {lo} END) "
        f"ELSE least(greatest({n} / {d}, {lo}), {hi}) END)"
    )


_NUMS = ",\n    ".join(f"{_num(c)} AS {c}" for c in NUMERIC_COLUMNS)

DISTINCT_RECORDS = "distinct_records AS (SELECT DISTINCT ON (record_id) * FROM app_snapshots)"

# Typed records, the catalog (release year >= 2014) and its labels.
CATALOG_CTES = f"""{DISTINCT_RECORDS},
typed AS (
  SELECT record_id, batch_id, app_id, crawled_at, name,
    {_date('release_date')} AS release_date,
    estimated_owners,
    {_strip_pseudo('genres')} AS genres,
    {_NUMS},
    supported_languages, developers, publishers,
    {_owners_mid('estimated_owners')} AS owners_mid
  FROM distinct_records
),
catalog AS (
  SELECT record_id, batch_id, app_id, crawled_at, name, release_date,
    CAST(year(release_date) AS INTEGER) AS release_year, estimated_owners, genres,
    {", ".join(NUMERIC_COLUMNS)},
    supported_languages, developers, publishers,
    {_labels('genres')} AS labels,
    owners_mid,
    positive + negative AS total_reviews,
    CASE WHEN positive + negative <> 0 THEN positive / (positive + negative) END AS satisfaction_ratio,
    {_clipped('avg_playtime_2w', 'avg_playtime_forever', 0.0, 1.0)} AS retention_ratio,
    {_clipped('avg_playtime_forever', 'median_playtime_forever', 1.0, 20.0)} AS playtime_skew
  FROM typed
  WHERE year(release_date) >= 2014
),
item_labels AS (SELECT record_id, unnest(labels) AS label FROM catalog)"""

_CATALOG_COLUMNS = (
    "record_id, batch_id, app_id, crawled_at, name, release_date, release_year, estimated_owners, genres, "
    + ", ".join(NUMERIC_COLUMNS)
    + ", supported_languages, developers, publishers, labels, owners_mid, total_reviews, "
    "satisfaction_ratio, retention_ratio, playtime_skew"
)

CLEAN_CATALOG = f"WITH {CATALOG_CTES}\nSELECT {_CATALOG_COLUMNS} FROM catalog"

NORMALIZE_RELEASE_DATES = f"""WITH {DISTINCT_RECORDS}
SELECT record_id, release_date AS release_date_raw, {_date('release_date')} AS release_date,
  CAST(year({_date('release_date')}) AS INTEGER) AS release_year
FROM distinct_records"""

COERCE_NUMERIC_COLUMNS = f"""WITH {DISTINCT_RECORDS}
SELECT record_id, {_NUMS} FROM distinct_records"""

OWNERS_MIDPOINTS = f"""WITH {DISTINCT_RECORDS}
SELECT record_id, estimated_owners, {_owners_mid('estimated_owners')} AS owners_mid FROM distinct_records"""

ITEM_LABELS = f"WITH {CATALOG_CTES}\nSELECT record_id, label FROM item_labels"

DERIVED_METRICS = f"""WITH {CATALOG_CTES}
SELECT record_id, total_reviews, satisfaction_ratio, retention_ratio, playtime_skew FROM catalog"""

REDUCE_EXPORT = """SELECT record_id, batch_id, app_id, crawled_at, name, release_date, estimated_owners, peak_ccu,
  price, supported_languages, metacritic_score, user_score, positive, negative, recommendations,
  avg_playtime_forever, avg_playtime_2w, median_playtime_forever, median_playtime_2w, developers,
  publishers, genres
FROM app_snapshots
WHERE right(release_date, 4) IN ('2014', '2015', '2016', '2017', '2018', '2019', '2020', '2021',
  '2022', '2023', '2024', '2025', '2026')"""

DEDUPE_EXPORT_RECORDS = f"WITH {DISTINCT_RECORDS}\nSELECT * FROM distinct_records"

DATE_PARSE_FAILURES = f"""WITH {DISTINCT_RECORDS}
SELECT release_date AS release_date_raw, count(*) AS n_records
FROM distinct_records WHERE {_date('release_date')} IS NULL
GROUP BY release_date"""

_AUDIT_TOKENS = "'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'None', 'null', 'NULL', '<NA>', '#NA', '#N/A'"


def _audit_row(c: str) -> str:
    t = _trim(c)
    missing = f"({c} IS NULL OR {t} = '' OR {t} IN ({_AUDIT_TOKENS}))"
    return (
        f"SELECT '{c}' AS column_name, count(*) AS n_records, "
        f"count(*) FILTER (WHERE {missing}) AS n_missing, "
        f"count(*) FILTER (WHERE NOT {missing} AND {_num(c)} IS NULL) AS n_invalid, "
        f"count(*) FILTER (WHERE NOT {missing} AND {_num(c)} IS NOT NULL) AS n_converted "
        "FROM distinct_records"
    )


NUMERIC_COERCION_AUDIT = f"WITH {DISTINCT_RECORDS}\n" + "\nUNION ALL ".join(_audit_row(c) for c in NUMERIC_COLUMNS)

_STRING_COLUMNS = [
    "name", "release_date", "estimated_owners", "peak_ccu", "required_age", "price", "discount",
    "dlc_count", "about_the_game", "supported_languages", "full_audio_languages", "header_image",
    "website", "support_url", "support_email", "metacritic_score", "user_score", "positive",
    "negative", "achievements", "recommendations", "notes", "avg_playtime_forever", "avg_playtime_2w",
    "median_playtime_forever", "median_playtime_2w", "developers", "publishers", "genres",
]

EXPORT_COLUMN_PROFILE = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_trim(c)} = '') AS n_blank, "
    f"count(DISTINCT {c}) AS n_distinct, CAST(max(length({c})) AS INTEGER) AS max_length FROM app_snapshots"
    for c in _STRING_COLUMNS
)

EXPORT_BATCH_RECONCILIATION = """SELECT b.batch_id, b.declared_rows,
  coalesce(s.n_rows, 0) AS n_rows, coalesce(s.n_records, 0) AS n_records,
  CASE WHEN b.declared_rows IS NULL THEN 'undeclared'
       WHEN b.declared_rows = coalesce(s.n_records, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM export_batches b
LEFT JOIN (SELECT batch_id, count(*) AS n_rows, count(DISTINCT record_id) AS n_records
           FROM app_snapshots GROUP BY batch_id) s USING (batch_id)"""

APP_CRAWL_HISTORY = f"""WITH {DISTINCT_RECORDS}
SELECT app_id, count(*) AS n_records, min(crawled_at) AS first_crawled_at,
  max(crawled_at) AS last_crawled_at, max({_num('peak_ccu')}) AS max_peak_ccu,
  arg_max_null(name, (crawled_at, record_id)) AS latest_name
FROM distinct_records GROUP BY app_id"""

QUARANTINE_REJECTED_RECORDS = f"""WITH {DISTINCT_RECORDS},
d AS (SELECT record_id, app_id, release_date AS release_date_raw,
        CAST(year({_date('release_date')}) AS INTEGER) AS release_year FROM distinct_records)
SELECT record_id, app_id, release_date_raw, release_year,
  CASE WHEN release_year IS NULL THEN 'no_date' ELSE 'before_2014' END AS reason
FROM d WHERE release_year IS NULL OR release_year < 2014"""

CURRENT_CATALOG = f"""WITH {CATALOG_CTES},
current AS (
  SELECT * FROM catalog
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY crawled_at DESC, record_id DESC) = 1
)
SELECT {_CATALOG_COLUMNS} FROM current"""

CATALOG_AS_OF = f"""WITH {CATALOG_CTES}
SELECT {_CATALOG_COLUMNS} FROM catalog
WHERE crawled_at <= TIMESTAMP '2025-07-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY crawled_at DESC, record_id DESC) = 1"""

TOP_APPS_BY_LABEL = f"""WITH {CATALOG_CTES},
current AS (
  SELECT * FROM catalog
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY crawled_at DESC, record_id DESC) = 1
),
rows AS (SELECT unnest(labels) AS label, app_id, name, peak_ccu FROM current WHERE peak_ccu IS NOT NULL)
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY peak_ccu DESC, app_id) AS INTEGER) AS rank,
  app_id, name, peak_ccu
FROM rows QUALIFY rank <= 10"""

TOP_LABELS_BY_COUNT_CURRENT = f"""WITH {CATALOG_CTES},
current AS (
  SELECT * FROM catalog
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY crawled_at DESC, record_id DESC) = 1
),
counts AS (SELECT label, count(*) AS n_apps
           FROM (SELECT unnest(labels) AS label FROM current) GROUP BY label),
top AS (SELECT label, n_apps, CAST(row_number() OVER (ORDER BY n_apps DESC, label) AS INTEGER) AS rank
        FROM counts QUALIFY rank <= 10)
SELECT label, n_apps, rank, n_apps = max(n_apps) OVER () AS is_leader FROM top"""

LABEL_VOCABULARY = f"WITH {CATALOG_CTES}\nSELECT DISTINCT label FROM item_labels"

_COUNTS = "counts AS (SELECT label, count(*) AS n_items FROM item_labels GROUP BY label)"
_WEIGHTS = """weights AS (SELECT l.label, coalesce(sum(c.owners_mid), 0.0) AS weight
  FROM item_labels l JOIN catalog c USING (record_id) GROUP BY l.label)"""

RANK_LABELS_BY_COUNT = f"""WITH {CATALOG_CTES}, {_COUNTS}
SELECT label, n_items, CAST(row_number() OVER (ORDER BY n_items DESC, label) AS INTEGER) AS rank FROM counts"""

RANK_LABELS_BY_SALES = f"""WITH {CATALOG_CTES}, {_WEIGHTS}
SELECT label, weight, CAST(row_number() OVER (ORDER BY weight DESC, label) AS INTEGER) AS rank FROM weights"""

TOP_LABELS_BY_COUNT = f"""WITH {CATALOG_CTES}, {_COUNTS},
top AS (SELECT label, n_items, CAST(row_number() OVER (ORDER BY n_items DESC, label) AS INTEGER) AS rank
        FROM counts QUALIFY rank <= 10)
SELECT label, n_items, rank, n_items = max(n_items) OVER () AS is_leader FROM top"""

_TOP_SALES = f"""{_WEIGHTS},
top_sales AS (SELECT label, weight, CAST(row_number() OVER (ORDER BY weight DESC, label) AS INTEGER) AS rank
              FROM weights QUALIFY rank <= 10)"""

TOP_LABELS_BY_SALES = f"""WITH {CATALOG_CTES}, {_TOP_SALES}
SELECT label, weight, rank, weight = max(weight) OVER () AS is_leader FROM top_sales"""

_FOCUS = f"""{_TOP_SALES},
focus AS (SELECT l.record_id, arg_min(t.label, t.rank) AS focus_label
          FROM item_labels l JOIN top_sales t USING (label) GROUP BY l.record_id)"""

_PRINCIPAL = f"""{_COUNTS},
ranked AS (SELECT label, row_number() OVER (ORDER BY n_items DESC, label) AS rank FROM counts),
principal AS (
  SELECT c.record_id, coalesce(p.principal_label, 'Other') AS principal_label FROM catalog c
  LEFT JOIN (SELECT l.record_id, arg_min(r.label, r.rank) AS principal_label
             FROM item_labels l JOIN ranked r USING (label) GROUP BY l.record_id) p USING (record_id)
)"""

FOCUS_LABELS = f"WITH {CATALOG_CTES}, {_FOCUS}\nSELECT record_id, focus_label FROM focus"

PRINCIPAL_LABELS = f"WITH {CATALOG_CTES}, {_PRINCIPAL}\nSELECT record_id, principal_label FROM principal"

CATALOG_HEADLINE = f"""WITH {CATALOG_CTES}
SELECT count(*) AS n_items, min(release_year) AS year_min, max(release_year) AS year_max,
  (SELECT count(DISTINCT label) FROM item_labels) AS n_labels, min(price) AS price_min, max(price) AS price_max
FROM catalog"""

YEARLY_CATALOG_SUMMARY = f"""WITH {CATALOG_CTES}
SELECT c.release_year, count(*) AS n_items,
  coalesce((SELECT count(DISTINCT l.label) FROM item_labels l JOIN catalog c2 USING (record_id)
            WHERE c2.release_year = c.release_year), 0) AS n_labels,
  min(price) AS price_min, max(price) AS price_max, coalesce(sum(owners_mid), 0.0) AS total_owners
FROM catalog c GROUP BY c.release_year"""

LABEL_DISPLAY_NAMES = f"""WITH {CATALOG_CTES},
v AS (SELECT DISTINCT label FROM item_labels),
n AS (SELECT label, 'Genre_' || replace(label, ' ', '_') AS indicator_name FROM v)
SELECT label, indicator_name, replace(replace(indicator_name, 'Genre_', ''), '_', ' ') AS display_name FROM n"""

UNPIVOT_INDICATOR_CATALOG = f"""WITH {CATALOG_CTES}
SELECT record_id, replace(replace('Genre_' || replace(label, ' ', '_'), 'Genre_', ''), '_', ' ') AS label
FROM item_labels"""

LABEL_YEAR_COUNTS = f"""WITH {CATALOG_CTES}
SELECT l.label, c.release_year, count(*) AS n_items
FROM item_labels l JOIN catalog c USING (record_id) GROUP BY l.label, c.release_year"""

LABEL_SALES_BY_YEAR = f"""WITH {CATALOG_CTES}
SELECT l.label, c.release_year, coalesce(sum(c.owners_mid), 0.0) AS weight
FROM item_labels l JOIN catalog c USING (record_id) GROUP BY l.label, c.release_year"""

LABEL_COOCCURRENCE = f"""WITH {CATALOG_CTES}
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_items
FROM item_labels a JOIN item_labels b ON a.record_id = b.record_id AND a.label < b.label
GROUP BY a.label, b.label"""

LABEL_RECEPTION_STATS = f"""WITH {CATALOG_CTES}
SELECT l.label, count(*) AS n_items, quantile_cont(c.price, 0.5) AS median_price,
  quantile_cont(c.satisfaction_ratio, 0.5) AS median_satisfaction, quantile_cont(c.peak_ccu, 0.5) AS median_peak_ccu
FROM item_labels l JOIN catalog c USING (record_id) GROUP BY l.label"""

_POPULARITY = f"""{_FOCUS},
popularity AS (
  SELECT c.record_id, c.name, f.focus_label, c.peak_ccu, c.satisfaction_ratio, c.recommendations, c.total_reviews
  FROM catalog c JOIN focus f USING (record_id)
  WHERE c.peak_ccu > 100 AND c.total_reviews >= 100
)"""

POPULARITY_RECEPTION = f"WITH {CATALOG_CTES}, {_POPULARITY}\nSELECT * FROM popularity"

_FLAGS = f"""{_POPULARITY},
flags AS (SELECT record_id, focus_label, satisfaction_ratio,
            coalesce(satisfaction_ratio BETWEEN 0.8 AND 1.0, false) AS in_band FROM popularity)"""

SATISFACTION_BAND_FLAGS = f"WITH {CATALOG_CTES}, {_FLAGS}\nSELECT * FROM flags"

SATISFACTION_BAND_SHARE_BY_LABEL = f"""WITH {CATALOG_CTES}, {_FLAGS}
SELECT focus_label, count(*) AS n_items, count(*) FILTER (WHERE in_band) AS n_in_band,
  CAST(count(*) FILTER (WHERE in_band) AS DOUBLE) / count(*) AS share_in_band
FROM flags GROUP BY focus_label"""

_PRICE_COHORT = f"""{_FOCUS},
price_cohort AS (
  SELECT c.*, f.focus_label FROM catalog c JOIN focus f USING (record_id)
  WHERE c.total_reviews >= 2000 AND c.price IS NOT NULL AND c.price > 0
    AND c.satisfaction_ratio BETWEEN 0 AND 1
)"""

PRICE_SATISFACTION_CORRELATION = f"""WITH {CATALOG_CTES}, {_PRICE_COHORT}
SELECT focus_label, count(*) AS n_items,
  CASE WHEN count(*) >= 2 AND var_samp(price) > 0 AND var_samp(satisfaction_ratio) > 0
       THEN corr(price, satisfaction_ratio) END AS pearson_r
FROM price_cohort GROUP BY focus_label"""

PRICE_SATISFACTION_FIT = f"""WITH {CATALOG_CTES}, {_PRICE_COHORT},
m AS (SELECT focus_label, count(*) AS n, avg(price) AS mx, avg(satisfaction_ratio) AS my,
        var_samp(price) AS vx, var_samp(satisfaction_ratio) AS vy,
        covar_samp(price, satisfaction_ratio) AS cxy
      FROM price_cohort GROUP BY focus_label)
SELECT focus_label, n AS n_items,
  CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
  CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m"""

_PROFILES = f"""{_PRINCIPAL},
cohort AS (SELECT * FROM catalog WHERE peak_ccu > 1000 AND total_reviews >= 1000),
t AS (SELECT quantile_cont(peak_ccu, 0.85) AS threshold FROM cohort),
profiles AS (
  SELECT c.record_id, c.name, p.principal_label, c.peak_ccu, c.satisfaction_ratio, c.total_reviews,
    t.threshold,
    CASE WHEN c.satisfaction_ratio >= 0.9 AND c.peak_ccu > t.threshold THEN 'Blockbuster'
         WHEN c.satisfaction_ratio >= 0.9 THEN 'Hidden Gem'
         WHEN c.satisfaction_ratio < 0.5 AND c.peak_ccu > t.threshold THEN 'Polarized'
         WHEN c.satisfaction_ratio < 0.5 THEN 'Disappointing'
         ELSE 'Mainstream' END AS profile
  FROM cohort c CROSS JOIN t JOIN principal p USING (record_id)
)"""

RECEPTION_PROFILES = f"WITH {CATALOG_CTES}, {_PROFILES}\nSELECT * FROM profiles"

PROFILE_COUNTS_BY_LABEL = f"""WITH {CATALOG_CTES}, {_PROFILES}
SELECT principal_label, profile, count(*) AS n_items FROM profiles GROUP BY ALL"""

PROFILE_THRESHOLD_SWEEP = f"""WITH {CATALOG_CTES},
cohorts AS (
  SELECT p.pair_id, c.peak_ccu, c.satisfaction_ratio
  FROM threshold_pairs p JOIN catalog c ON c.peak_ccu > p.ccu_min AND c.total_reviews >= p.reviews_min
),
t AS (SELECT pair_id, quantile_cont(peak_ccu, 0.85) AS threshold FROM cohorts GROUP BY pair_id),
classified AS (
  SELECT c.pair_id,
    CASE WHEN c.satisfaction_ratio >= 0.9 AND c.peak_ccu > t.threshold THEN 'Blockbuster'
         WHEN c.satisfaction_ratio >= 0.9 THEN 'Hidden Gem'
         WHEN c.satisfaction_ratio < 0.5 AND c.peak_ccu > t.threshold THEN 'Polarized'
         WHEN c.satisfaction_ratio < 0.5 THEN 'Disappointing'
         ELSE 'Mainstream' END AS profile
  FROM cohorts c JOIN t USING (pair_id)
),
counts AS (SELECT pair_id, profile, count(*) AS n FROM classified GROUP BY ALL),
profiles AS (SELECT unnest(['Blockbuster', 'Hidden Gem', 'Polarized', 'Disappointing', 'Mainstream']) AS profile)
SELECT p.pair_id, p.ccu_min, p.reviews_min, t.threshold, pr.profile, coalesce(c.n, 0) AS n_items
FROM threshold_pairs p CROSS JOIN profiles pr
LEFT JOIN t USING (pair_id)
LEFT JOIN counts c ON c.pair_id = p.pair_id AND c.profile = pr.profile"""

_RETENTION = """retention AS (
  SELECT record_id, name, avg_playtime_forever, median_playtime_forever, retention_ratio, playtime_skew,
    quantile_cont(avg_playtime_forever, 0.5) OVER () AS cohort_median
  FROM catalog
  WHERE avg_playtime_forever > 60 AND median_playtime_forever > 0 AND avg_playtime_2w IS NOT NULL
),
quadrants AS (
  SELECT record_id, retention_ratio, avg_playtime_forever, cohort_median,
    coalesce(retention_ratio >= 0.5, false) AS high_retention,
    coalesce(avg_playtime_forever > cohort_median, false) AS high_intensity
  FROM retention
)"""

RETENTION_INTENSITY = f"""WITH {CATALOG_CTES}, {_RETENTION}
SELECT record_id, name, avg_playtime_forever, median_playtime_forever, retention_ratio, playtime_skew, cohort_median
FROM retention"""

RETENTION_QUADRANTS = f"WITH {CATALOG_CTES}, {_RETENTION}\nSELECT * FROM quadrants"

QUADRANT_COUNTS_BY_LABEL = f"""WITH {CATALOG_CTES}, {_RETENTION}, {_PRINCIPAL}
SELECT p.principal_label, q.high_retention, q.high_intensity, count(*) AS n_items
FROM quadrants q JOIN principal p USING (record_id) GROUP BY ALL"""

LABEL_RETENTION_STATS = f"""WITH {CATALOG_CTES}, {_RETENTION}, {_PRINCIPAL}
SELECT p.principal_label, count(*) AS n_items, quantile_cont(r.retention_ratio, 0.5) AS median_retention,
  quantile_cont(r.playtime_skew, 0.5) AS median_skew
FROM retention r JOIN principal p USING (record_id) GROUP BY p.principal_label"""

STREAMING_LABEL_COUNTS = f"""WITH {CATALOG_CTES}, {_COUNTS}
SELECT label, n_items FROM counts"""

STREAMING_DAILY_CRAWL_COUNTS = f"""WITH {DISTINCT_RECORDS}
SELECT CAST(crawled_at AS DATE) AS crawl_date, count(*) AS n_records, count(DISTINCT app_id) AS n_apps
FROM distinct_records GROUP BY ALL"""

LABEL_SATISFACTION_TREND = f"""WITH {CATALOG_CTES}
SELECT l.label, c.release_year, count(*) AS n_items, count(c.satisfaction_ratio) AS n_rated,
  quantile_cont(c.satisfaction_ratio, 0.5) AS median_satisfaction
FROM item_labels l JOIN catalog c USING (record_id) GROUP BY l.label, c.release_year"""

PRICE_BAND_RECEPTION = f"""WITH {CATALOG_CTES},
banded AS (
  SELECT record_id, satisfaction_ratio,
    CASE WHEN price IS NULL THEN 'unknown' WHEN price <= 0 THEN 'free' WHEN price < 5 THEN 'under_5'
         WHEN price < 15 THEN '5_to_15' WHEN price < 30 THEN '15_to_30' ELSE '30_plus' END AS price_band
  FROM catalog
)
SELECT b.price_band, l.label, count(*) AS n_items, count(b.satisfaction_ratio) AS n_rated,
  quantile_cont(b.satisfaction_ratio, 0.5) AS median_satisfaction
FROM item_labels l JOIN banded b USING (record_id) GROUP BY b.price_band, l.label"""

APP_METRIC_DRIFT = f"""WITH {CATALOG_CTES},
ends AS (
  SELECT app_id, count(*) AS n_records,
    arg_min_null({{'t': crawled_at, 'p': peak_ccu, 'r': total_reviews, 'c': price}}, (crawled_at, record_id)) AS f,
    arg_max_null({{'t': crawled_at, 'p': peak_ccu, 'r': total_reviews, 'c': price}}, (crawled_at, record_id)) AS l
  FROM catalog GROUP BY app_id
)
SELECT app_id, n_records, f.t AS first_crawled_at, l.t AS last_crawled_at, f.p AS first_peak_ccu,
  l.p AS last_peak_ccu, l.p - f.p AS peak_ccu_change, l.r - f.r AS total_reviews_change, l.c - f.c AS price_change
FROM ends"""

DEVELOPER_PORTFOLIO = f"""WITH {CATALOG_CTES},
current AS (
  SELECT * FROM catalog
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY crawled_at DESC, record_id DESC) = 1
)
SELECT c.developers AS developer, count(*) AS n_apps,
  coalesce((SELECT count(DISTINCT l) FROM (SELECT unnest(c2.labels) AS l FROM current c2
            WHERE c2.developers = c.developers)), 0) AS n_labels,
  coalesce(sum(c.owners_mid), 0.0) AS total_owners,
  quantile_cont(c.satisfaction_ratio, 0.5) AS median_satisfaction
FROM current c WHERE c.developers IS NOT NULL GROUP BY c.developers"""

REVIEW_VELOCITY = f"""WITH {CATALOG_CTES},
paired AS (
  SELECT app_id, crawled_at, total_reviews,
    lag(crawled_at) OVER w AS prev_t, lag(total_reviews) OVER w AS prev_r
  FROM catalog WINDOW w AS (PARTITION BY app_id ORDER BY crawled_at, record_id)
),
intervals AS (
  SELECT app_id, total_reviews - prev_r AS gained,
    CASE WHEN epoch_us(crawled_at) - epoch_us(prev_t) > 0
         THEN (total_reviews - prev_r) / ((epoch_us(crawled_at) - epoch_us(prev_t)) / 86400e6) END AS per_day
  FROM paired WHERE prev_t IS NOT NULL
)
SELECT app_id, count(per_day) AS n_intervals, quantile_cont(per_day, 0.5) AS median_reviews_per_day,
  max(per_day) AS max_reviews_per_day, coalesce(sum(gained), 0.0) AS reviews_gained
FROM intervals GROUP BY app_id"""

LABEL_CHURN_BY_CRAWL_MONTH = f"""WITH {CATALOG_CTES},
paired AS (
  SELECT app_id, crawled_at, labels, lag(labels) OVER w AS prev_labels
  FROM catalog WINDOW w AS (PARTITION BY app_id ORDER BY crawled_at, record_id)
),
events AS (
  SELECT app_id, CAST(date_trunc('month', crawled_at) AS DATE) AS crawl_month, unnest(list_filter(labels, lambda l: NOT list_contains(prev_labels, l))) AS label, true AS is_gain
  FROM paired WHERE prev_labels IS NOT NULL
  UNION ALL
  SELECT app_id, CAST(date_trunc('month', crawled_at) AS DATE), unnest(list_filter(prev_labels, lambda l: NOT list_contains(labels, l))), false
  FROM paired WHERE prev_labels IS NOT NULL
)
SELECT label, crawl_month, count(DISTINCT app_id) FILTER (WHERE is_gain) AS n_apps_gained,
  count(DISTINCT app_id) FILTER (WHERE NOT is_gain) AS n_apps_lost
FROM events GROUP BY label, crawl_month"""

LANGUAGE_REACH = f"""WITH {CATALOG_CTES},
current AS (
  SELECT * FROM catalog
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY crawled_at DESC, record_id DESC) = 1
),
langs AS (
  SELECT app_id, labels, satisfaction_ratio,
    unnest(list_distinct(list_filter(regexp_extract_all(coalesce(supported_languages, ''), '''([^'']*)''', 1),
                                     lambda t: length(t) > 0))) AS language
  FROM current
),
lang_labels AS (SELECT language, unnest(labels) AS label FROM langs)
SELECT l.language, count(*) AS n_apps,
  coalesce((SELECT count(DISTINCT label) FROM lang_labels x WHERE x.language = l.language), 0) AS n_labels,
  quantile_cont(l.satisfaction_ratio, 0.5) AS median_satisfaction
FROM langs l GROUP BY l.language"""
