"""DuckDB statements for the jobs of ``timelines``, over the export tables as views.

They build the whole catalog at every moment and are written for clarity.
"""

from __future__ import annotations

from storelens.plans.duckdb_sql import CATALOG_CTES

CATALOG_HEADLINE_HISTORY = f"""WITH {CATALOG_CTES},
moments AS (SELECT DISTINCT delivered_at FROM export_batches),
standing AS (
  SELECT DISTINCT ON (delivered_at, app_id) delivered_at, app_id, release_year, price, labels
  FROM moments JOIN catalog ON crawled_at <= delivered_at
  ORDER BY delivered_at, app_id, crawled_at DESC, record_id DESC
),
used AS (SELECT delivered_at, count(DISTINCT label) AS n FROM (SELECT delivered_at, unnest(labels) AS label FROM standing) GROUP BY ALL)
SELECT delivered_at, count(app_id) AS n_items, min(release_year) AS year_min, max(release_year) AS year_max,
  coalesce(any_value(used.n), 0) AS n_labels, min(price) AS price_min, max(price) AS price_max
FROM moments LEFT JOIN standing USING (delivered_at) LEFT JOIN used USING (delivered_at)
GROUP BY delivered_at"""

PROFILE_TRANSITIONS = f"""WITH {CATALOG_CTES},
bounds AS (SELECT date_trunc('quarter', min(crawled_at)) AS first, max(crawled_at) AS latest FROM catalog),
moments AS (
  SELECT unnest(generate_series(CAST(first AS TIMESTAMP), latest + INTERVAL 3 MONTHS - INTERVAL 1 MICROSECOND, INTERVAL 3 MONTHS)) AS moment
  FROM bounds
),
standing AS (
  SELECT DISTINCT ON (moment, app_id) moment, app_id, peak_ccu, total_reviews, satisfaction_ratio
  FROM moments JOIN catalog ON crawled_at <= moment
  ORDER BY moment, app_id, crawled_at DESC, record_id DESC
),
cohort AS (
  SELECT *, quantile_cont(peak_ccu, 0.85) OVER (PARTITION BY moment) AS t
  FROM standing WHERE peak_ccu > 1000 AND total_reviews >= 1000
),
profiled AS (
  SELECT moment, app_id,
    CASE WHEN satisfaction_ratio >= 0.9 AND peak_ccu > t THEN 'Blockbuster'
         WHEN satisfaction_ratio >= 0.9 THEN 'Hidden Gem'
         WHEN satisfaction_ratio < 0.5 AND peak_ccu > t THEN 'Polarized'
         WHEN satisfaction_ratio < 0.5 THEN 'Disappointing'
         ELSE 'Mainstream' END AS profile
  FROM cohort
),
old AS (SELECT moment + INTERVAL 3 MONTHS AS moment, app_id, profile FROM profiled)
SELECT moment, coalesce(old.profile, 'Outside') AS from_profile, coalesce(new.profile, 'Outside') AS to_profile, count(*) AS n_apps
FROM old FULL JOIN profiled AS new USING (moment, app_id)
WHERE moment > (SELECT first FROM bounds) AND moment IN (SELECT moment FROM moments)
GROUP BY ALL"""

RETENTION_SINCE_LAUNCH = f"""WITH {CATALOG_CTES},
pages AS (SELECT DISTINCT ON (app_id) app_id, release_date, labels FROM catalog ORDER BY app_id, crawled_at DESC, record_id DESC),
players AS (
  SELECT app_id, date_diff('month', p.release_date, CAST(c.crawled_at AS DATE)) AS age_months, max(c.peak_ccu) AS players
  FROM catalog c JOIN pages p USING (app_id) WHERE c.peak_ccu IS NOT NULL GROUP BY ALL
),
retained AS (
  SELECT p.app_id, p.age_months, p.players / l.players AS retained
  FROM players p JOIN players l ON l.app_id = p.app_id AND l.age_months = 0 AND l.players > 0
  WHERE p.age_months >= 0
),
labelled AS (SELECT unnest(labels) AS label, age_months, retained FROM retained JOIN pages USING (app_id))
SELECT label, CAST(age_months AS INTEGER) AS age_months, count(*) AS n_apps, median(retained) AS median_retained
FROM labelled GROUP BY ALL"""

RECENT_REVIEW_RECEPTION = f"""WITH {CATALOG_CTES},
monthly AS (
  SELECT DISTINCT ON (app_id, month) app_id, CAST(date_trunc('month', crawled_at) AS DATE) AS month,
    positive, negative, total_reviews, satisfaction_ratio
  FROM catalog WHERE positive IS NOT NULL AND negative IS NOT NULL
  ORDER BY app_id, month, crawled_at DESC, record_id DESC
),
compared AS (
  SELECT app_id, month, positive - lag(positive) OVER w AS liked, negative - lag(negative) OVER w AS disliked,
    total_reviews - lag(total_reviews) OVER w AS new_reviews, lag(satisfaction_ratio) OVER w AS earlier_satisfaction
  FROM monthly WINDOW w AS (PARTITION BY app_id ORDER BY month)
)
SELECT app_id, month, new_reviews, liked / new_reviews AS new_satisfaction, earlier_satisfaction,
  coalesce(new_reviews >= 100 AND earlier_satisfaction >= 0.8 AND liked / new_reviews < 0.5, false) AS is_backlash
FROM compared WHERE liked >= 0 AND disliked >= 0 AND new_reviews > 0"""
