"""Reference DuckDB SQL for the deterministic parts of the model outputs, used by tests."""

from shoalbook.analysis.sql import SINGLE_LETTER_RATINGS, POINTS

_SWEEP_CTES = ", ".join(f"""sweep{iteration} AS (
        SELECT species_id, location_id, year, x,
            avg(x - place) OVER (PARTITION BY species_id, year) AS effect
        FROM (SELECT *, avg(x - effect) OVER (PARTITION BY species_id, location_id) AS place
              FROM sweep{iteration - 1}))""" for iteration in range(1, 11))

STANDARDIZED_RATES = f"""
    WITH sweep0 AS (
        SELECT species_id, location_id, year, ln(quantity / effort) AS x, 0 AS effect
        FROM {POINTS} WHERE quantity > 0 AND effort > 0),
    {_SWEEP_CTES}
    SELECT species_id, year, count(*) AS locations,
        exp(avg(effect) - avg(avg(effect)) OVER (PARTITION BY species_id)) AS rate_index
    FROM sweep10 GROUP BY species_id, year"""

SCORED_CASES = f"""
    SELECT location_id, species_id, year, status = 'O' AS overfished
    FROM (FROM {SINGLE_LETTER_RATINGS} QUALIFY assessment_id
              = max(assessment_id) OVER (PARTITION BY location_id, species_id, year)) r
    WHERE year > 2015 AND 5 <= (
        SELECT count(*) FROM {POINTS} p WHERE p.location_id = r.location_id
            AND p.species_id = r.species_id AND p.year <= r.year AND p.quantity > 0)"""

UNRATED_STOCKS = f"""
    SELECT location_id, species_id, max(year) AS year, count(*) FILTER (quantity > 0) AS catches,
        CASE WHEN catches < 5 THEN 'too_few_catches' END AS unscored
    FROM {POINTS}
    ANTI JOIN (FROM assessment WHERE trim(status, ' ') <> '') USING (location_id, species_id)
    GROUP BY location_id, species_id"""

HELD_OUT_CATCHES = f"""
    SELECT location_id, species_id, max(year) AS year, arg_max(quantity, year) AS actual,
        list(quantity ORDER BY year)[-2] AS previous
    FROM {POINTS} WHERE quantity > 0 GROUP BY location_id, species_id HAVING count(*) >= 10"""

CATCH_PROFILES = f"""
    SELECT location_id, species_id,
        {", ".join(f"m[{n}] / list_max(m) AS p{n}" for n in range(1, 6))}
    FROM (SELECT location_id, species_id, list(middle ORDER BY period) AS m
          FROM (SELECT location_id, species_id, (year - 1999) // 5 AS period,
                    median(quantity) AS middle
                FROM {POINTS} WHERE quantity > 0 AND year BETWEEN 1999 AND 2023 GROUP BY ALL)
          GROUP BY ALL)
    WHERE len(m) = 5"""
