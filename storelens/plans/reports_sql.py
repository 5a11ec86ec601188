"""DuckDB statements for the jobs of ``reports``, over the export tables as views.

Like those of ``duckdb_sql``, they state each result a second time for the
tests and are written for clarity.
"""

from __future__ import annotations

from storelens.plans.duckdb_sql import CATALOG_CTES, _num

_DISCOUNTED = f"""WITH {CATALOG_CTES},
discounted AS (SELECT c.*, {_num('d.discount')} AS discount FROM catalog c JOIN distinct_records d USING (record_id))"""

_DESCRIPTION = "name, release_date, price, discount, labels, developers, publishers"

CATALOG_CHANGE_HISTORY = f"""{_DISCOUNTED},
states AS (
  SELECT DISTINCT ON (app_id, crawled_at) app_id, crawled_at, ({_DESCRIPTION}) AS page, {_DESCRIPTION}
  FROM discounted ORDER BY app_id, crawled_at, record_id DESC
),
compared AS (
  SELECT *, row_number() OVER w = 1 OR page IS DISTINCT FROM lag(page) OVER w AS starts
  FROM states WINDOW w AS (PARTITION BY app_id ORDER BY crawled_at)
)
SELECT app_id, CAST(row_number() OVER w AS INTEGER) AS version, crawled_at AS valid_from,
  lead(crawled_at) OVER w AS valid_to, {_DESCRIPTION}
FROM compared WHERE starts WINDOW w AS (PARTITION BY app_id ORDER BY crawled_at)"""

LABEL_PRICE_ELASTICITY = f"""{_DISCOUNTED},
pairs AS (
  SELECT labels, price, peak_ccu, discount, lag(price) OVER w AS price0, lag(peak_ccu) OVER w AS ccu0, lag(discount) OVER w AS discount0
  FROM discounted WINDOW w AS (PARTITION BY app_id ORDER BY crawled_at, record_id)
),
changes AS (
  SELECT unnest(labels) AS label, ln((100 - discount) / (100 - discount0)) AS x, ln(peak_ccu / ccu0) AS y, discount <> discount0 AS changed
  FROM pairs
  WHERE price > 0 AND price0 > 0 AND peak_ccu > 0 AND ccu0 > 0
    AND discount >= 0 AND discount < 100 AND discount0 >= 0 AND discount0 < 100
)
SELECT label, count(*) AS n_pairs, count(*) FILTER (changed) AS n_changes,
  CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS elasticity
FROM changes GROUP BY label"""

CATALOG_CUBE = f"""WITH {CATALOG_CTES},
banded AS (
  SELECT *, CASE WHEN price IS NULL THEN 'unknown' WHEN price <= 0 THEN 'free' WHEN price < 5 THEN 'under 5'
    WHEN price < 15 THEN '5-15' WHEN price < 30 THEN '15-30' ELSE '30 plus' END AS price_band
  FROM catalog
),
labelled AS (SELECT unnest(labels) AS label, release_year, price_band, owners_mid, satisfaction_ratio FROM banded)
SELECT label, release_year, price_band, count(*) AS n_items, coalesce(sum(owners_mid), 0) AS total_owners,
  median(satisfaction_ratio) AS median_satisfaction
FROM labelled GROUP BY GROUPING SETS ((label, release_year, price_band), (label, release_year), (label, price_band), (label))
UNION ALL
SELECT NULL, release_year, price_band, count(*), coalesce(sum(owners_mid), 0), median(satisfaction_ratio)
FROM banded GROUP BY GROUPING SETS ((release_year, price_band), (release_year), (price_band), ())"""
