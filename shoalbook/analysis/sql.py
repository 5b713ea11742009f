"""DuckDB reference queries for the analyses. Tests compare job output against their results."""

from shoalbook.loads.sql import SOURCE_RESULTS
from shoalbook.reports.sql import HISTORY_SUMMARY_FILTER, share_columns_sql
from shoalbook.sources.sql import CAPTURE_ROWS, STATUS_RECORDS

_TONNAGE_ROWS = (
    "(FROM capture_fact WHERE unit = 't' AND year IS NOT NULL AND quantity IS NOT NULL)"
)

_STOCK_CATCHES = (
    f"(FROM {_TONNAGE_ROWS} WHERE area_id IS NOT NULL AND species_id IS NOT NULL)"
)

POINTS = """(
    FROM capture_fact WHERE location_id IS NOT NULL AND species_id IS NOT NULL AND year IS NOT NULL
    QUALIFY capture_id = max(capture_id) OVER (PARTITION BY location_id, species_id, year))"""

SINGLE_LETTER_RATINGS = """(
    SELECT * REPLACE (upper(status) AS status) FROM assessment
    WHERE kind = 'history' AND year IS NOT NULL AND species_id <> 8140
        AND upper(status) IN ('U', 'F', 'O'))"""

CATCH_ROLLUP = " UNION ALL ".join(
    f"""SELECT '{level}' AS level, year, {area} AS area_id, {group} AS group_id,
        sum(quantity) AS tonnes, count(*) AS row_count, count(DISTINCT species_id) AS species_count
    FROM {_TONNAGE_ROWS} LEFT JOIN species USING (species_id) GROUP BY ALL"""
    for level, area, group in (
        ("area_group", "area_id", "group_id"),
        ("area", "area_id", "NULL"),
        ("group", "NULL", "group_id"),
        ("all", "NULL", "NULL"),
    )
)

TOP_SPECIES = f"""
    SELECT area_id, decade,
        (row_number() OVER (w ORDER BY round(tonnes, 3) DESC, species_id))::int AS position,
        species_id, scientific_name, tonnes, tonnes / nullif(sum(tonnes) OVER w, 0) AS share
    FROM (SELECT area_id, (floor(year / 10) * 10)::int AS decade, species_id,
              sum(quantity) AS tonnes FROM {_STOCK_CATCHES} GROUP BY ALL)
    LEFT JOIN species USING (species_id)
    WINDOW w AS (PARTITION BY area_id, decade) QUALIFY position <= 10"""

LARGEST_UNASSESSED = f"""
    SELECT area_id, (row_number() OVER (
            PARTITION BY area_id ORDER BY round(tonnes, 3) DESC, species_id))::int AS position,
        species_id, scientific_name, tonnes
    FROM (SELECT area_id, species_id, sum(quantity) AS tonnes FROM {_STOCK_CATCHES}
          ANTI JOIN (FROM assessment WHERE location_id IS NULL AND status <> '')
              USING (area_id, species_id)
          WHERE year BETWEEN 2014 AND 2023 AND species_id <> 8140 GROUP BY ALL)
    LEFT JOIN species USING (species_id) QUALIFY position <= 20"""

MONITORED_SHARES = f"""
    SELECT area_id, year, sum(quantity) AS tonnes,
        coalesce(sum(quantity) FILTER (watched), 0) / nullif(tonnes, 0) AS monitored_share,
        coalesce(sum(quantity) FILTER (qualifier = 'E'), 0) / nullif(tonnes, 0) AS estimated_share,
        count(DISTINCT species_id) FILTER (watched) AS monitored_species
    FROM (SELECT *, EXISTS (FROM area_species b WHERE b.area_id = c.area_id
              AND b.species_id = c.species_id AND monitoring = 1) AS watched FROM {_TONNAGE_ROWS} c)
    WHERE area_id IS NOT NULL GROUP BY area_id, year"""

CATCH_TRENDS = f"""
    SELECT *,
        tonnes / nullif(max(tonnes) OVER (w RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0)
            AS growth_factor,
        avg(tonnes) OVER (w RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS mean_5y,
        max(tonnes) OVER w AS peak_tonnes, tonnes / nullif(peak_tonnes, 0) AS peak_ratio
    FROM (SELECT area_id, species_id, year, sum(quantity) AS tonnes
          FROM {_STOCK_CATCHES} GROUP BY ALL)
    WINDOW w AS (PARTITION BY area_id, species_id ORDER BY year::bigint)"""

OFFICIAL_AGAINST_LOCAL = f"""
    SELECT area_id, species_id, year, official_tonnes, local_tonnes,
        coalesce(locations, 0) AS locations, local_tonnes / nullif(official_tonnes, 0) AS ratio
    FROM (SELECT area_id, species_id, year, sum(quantity) AS official_tonnes
          FROM {_STOCK_CATCHES} WHERE location_id IS NULL GROUP BY ALL)
    FULL JOIN (
        SELECT area_id, species_id, year, sum(quantity) AS local_tonnes, count(*) AS locations
        FROM (FROM capture_fact
              WHERE area_id IS NOT NULL AND location_id IS NOT NULL AND species_id IS NOT NULL
                  AND year IS NOT NULL AND quantity IS NOT NULL
              QUALIFY capture_id
                  = max(capture_id) OVER (PARTITION BY area_id, location_id, species_id, year))
        GROUP BY ALL) USING (area_id, species_id, year)"""

CATCH_RATES = f"""
    SELECT location_id, species_id, year, quantity / effort AS rate,
        rate / nullif(avg(quantity / effort) OVER w, 0) AS relative_rate,
        index_value / nullif(avg(index_value) OVER w, 0) AS relative_index
    FROM {POINTS} WHERE quantity >= 0 AND effort > 0
    WINDOW w AS (PARTITION BY location_id, species_id)"""

GAPLESS_SERIES = f"""
    WITH observed AS (FROM {POINTS} WHERE quantity IS NOT NULL AND year BETWEEN 1945 AND 2040),
    years AS (
        SELECT location_id AS l, species_id AS s, unnest(range(lo, hi + 1))::int AS y
        FROM (SELECT location_id, species_id, min(year) AS lo, max(year) AS hi
              FROM observed GROUP BY ALL))
    SELECT l AS location_id, s AS species_id, y AS year,
        CASE WHEN a.year = y THEN a.quantity
            ELSE (a.quantity * (b.year - y) + b.quantity * (y - a.year)) / (b.year - a.year)
        END AS quantity, a.year <> y AS filled
    FROM years
    ASOF JOIN observed a ON a.location_id = l AND a.species_id = s AND y >= a.year
    ASOF JOIN observed b ON b.location_id = l AND b.species_id = s AND y <= b.year"""

ABUNDANCE_TRENDS = f"""
    SELECT location_id, species_id, count(*) AS points, min(year) AS first_year,
        max(year) AS last_year, exp(regr_slope(ln(index_value), year)) AS yearly_factor,
        exp(regr_intercept(ln(index_value), year) + regr_slope(ln(index_value), year) * max(year))
            AS fitted_last
    FROM {POINTS} WHERE index_value > 0 GROUP BY location_id, species_id HAVING count(*) >= 5"""

CATCH_OUTLIERS = f"""
    SELECT capture_id, location_id, species_id, year, quantity,
        quantile_disc(quantity, 0.5) OVER w AS median, quantity / median AS ratio
    FROM {POINTS} WHERE quantity > 0 WINDOW w AS (PARTITION BY location_id, species_id)
    QUALIFY count(*) OVER w >= 8 AND (quantity > 64 * median OR quantity < median / 64)"""

YEARLY_STATUS_SHARES = f"""
    SELECT area_id, year, {share_columns_sql()} FROM assessment
    WHERE {HISTORY_SUMMARY_FILTER} AND area_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL"""

STOCKS_BY_LATEST_STATUS = f"""
    SELECT CASE grouping(region, area_code) WHEN 0 THEN 'area' WHEN 1 THEN 'region' ELSE 'all' END
            AS level,
        region, area_code, count(*) AS stocks, count(*) FILTER (status = 'U') AS underfished,
        count(*) FILTER (status = 'F') AS fullyfished, count(*) FILTER (status = 'O') AS overfished,
        100 * count(*) FILTER (status <> 'O') / count(*) AS sustainable_pct
    FROM (FROM {SINGLE_LETTER_RATINGS} QUALIFY row_number() OVER (
              PARTITION BY area_id, species_id, location_id
              ORDER BY year DESC, assessment_id DESC) = 1)
    JOIN fishing_area USING (area_id) GROUP BY ROLLUP (region, area_code) HAVING count(*) > 0"""

_STOCK_YEAR = "area_id, species_id, location_id, year"

STATUS_TRANSITIONS = f"""
    WITH steps AS (
        SELECT area_id, lag(status) OVER w AS from_status, status AS to_status,
            year::bigint - lag(year) OVER w AS gap
        FROM (FROM {SINGLE_LETTER_RATINGS} WHERE area_id IS NOT NULL
              QUALIFY assessment_id = max(assessment_id) OVER (PARTITION BY {_STOCK_YEAR}))
        WINDOW w AS (PARTITION BY area_id, species_id, location_id ORDER BY year))
    SELECT area_id, from_status, to_status, count(*) AS transitions, avg(gap) AS mean_years,
        count(*) / sum(count(*)) OVER (PARTITION BY area_id, from_status) AS probability
    FROM steps WHERE from_status IS NOT NULL GROUP BY area_id, from_status, to_status"""

TIER_AGREEMENT = f"""
    WITH rated AS (FROM {SINGLE_LETTER_RATINGS}
        QUALIFY assessment_id = max(assessment_id) OVER (PARTITION BY {_STOCK_YEAR}, tier)),
    compared AS (
        SELECT area_id, a.status AS tier1_status, b.status AS tier2_status,
            avg((a.status = b.status)::int) OVER (PARTITION BY area_id) AS area_agreement
        FROM rated a JOIN rated b USING (area_id, species_id, year)
        WHERE a.location_id IS NOT DISTINCT FROM b.location_id AND a.tier = 1 AND b.tier = 2)
    SELECT area_id, tier1_status, tier2_status, count(*) AS stock_years, area_agreement
    FROM compared GROUP BY ALL"""

LANDINGS_BY_STATUS = f"""
    SELECT *, quantity / nullif(sum(quantity) OVER (PARTITION BY year), 0) AS share
    FROM (SELECT p.year, coalesce(r.status, 'unrated') AS status, count(*) AS points,
              coalesce(sum(p.quantity), 0) AS quantity
          FROM {POINTS} p ASOF LEFT JOIN (
              FROM {SINGLE_LETTER_RATINGS} QUALIFY assessment_id
                  = max(assessment_id) OVER (PARTITION BY location_id, species_id, year)) r
              ON p.location_id = r.location_id AND p.species_id = r.species_id AND p.year >= r.year
          GROUP BY ALL)"""

PAIRED_RATIOS = f"""
    SELECT *, CASE WHEN bbmsy IS NULL OR ffmsy IS NULL THEN NULL
        WHEN bbmsy >= 1 THEN if(ffmsy > 1, 'overfishing', 'healthy')
        ELSE if(ffmsy > 1, 'critical', 'rebuilding') END AS quadrant
    FROM (SELECT file_name, stock, year,
              arg_max(mean, line_no) FILTER (variable ILIKE '%bmsy%') AS bbmsy,
              arg_max(mean, line_no) FILTER (variable ILIKE '%fmsy%') AS ffmsy
          FROM {STATUS_RECORDS}
          WHERE stock IS NOT NULL AND year IS NOT NULL AND mean IS NOT NULL GROUP BY ALL)
    WHERE coalesce(bbmsy, ffmsy) IS NOT NULL"""

BEST_GRADED = f"""
    SELECT area_code, scientific_name, source, grade, year, status, mean AS bbmsy,
        count(DISTINCT source) OVER w AS sources, min(mean) OVER w AS lowest_bbmsy,
        max(mean) OVER w AS highest_bbmsy
    FROM ({SOURCE_RESULTS})
    WHERE result_flag = 'current' AND variable ILIKE '%bmsy%' AND area_code IS NOT NULL
        AND scientific_name IS NOT NULL AND year IS NOT NULL AND mean IS NOT NULL
    WINDOW w AS (PARTITION BY area_code, scientific_name)
    QUALIFY row_number() OVER (w ORDER BY
        CASE lower(grade) WHEN 'high' THEN 1 WHEN 'medium' THEN 2 WHEN 'low' THEN 3 ELSE 4 END,
        year DESC, source, line_no) = 1"""

FREQUENT_CODES = f"""
    SELECT species_code, area_code, count(*) AS estimated_rows FROM {CAPTURE_ROWS}
    WHERE species_code IS NOT NULL AND area_code IS NOT NULL GROUP BY species_code, area_code
    QUALIFY count(*) >= 0.0015::double * sum(count(*)) OVER ()"""
