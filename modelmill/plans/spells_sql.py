"""DuckDB SQL for the spell queries with deterministic results."""

from modelmill.plans.instructions_sql import strip_sql

SAMPLE_CTES = """
usable AS (SELECT * FROM spell_samples WHERE isfinite(mana_cost) AND isfinite(damage)),
train AS (SELECT * FROM usable WHERE label IS NOT NULL),
scaler AS (
    SELECT avg(mana_cost) AS cost_mean, coalesce(nullif(stddev_pop(mana_cost), 0), 1) AS cost_unit,
           avg(damage) AS damage_mean, coalesce(nullif(stddev_pop(damage), 0), 1) AS damage_unit
    FROM train
)
"""

DISCRIMINANT_CTES = f"""
{SAMPLE_CTES},
classes AS (SELECT label, count(*) AS n, avg(mana_cost) AS x, avg(damage) AS y FROM train GROUP BY label),
pooled AS (
    SELECT sum((mana_cost - x) ** 2) / (count(*) - 2) AS xx, sum((damage - y) ** 2) / (count(*) - 2) AS yy,
           sum((mana_cost - x) * (damage - y)) / (count(*) - 2) AS xy
    FROM train JOIN classes USING (label)
),
discriminant AS (
    SELECT (a.x + b.x) / 2 AS mid_x, (a.y + b.y) / 2 AS mid_y, ln(b.n / a.n) AS prior,
           (yy * (b.x - a.x) - xy * (b.y - a.y)) / (xx * yy - xy * xy) AS weight_x,
           (xx * (b.y - a.y) - xy * (b.x - a.x)) / (xx * yy - xy * xy) AS weight_y
    FROM pooled, classes a, classes b WHERE a.label = 0 AND b.label = 1
)
"""

DISCRIMINANT_SCORE = "1 / (1 + exp(-((mana_cost - mid_x) * weight_x + (damage - mid_y) * weight_y + prior)))"

SPELL_LABEL_FEATURES = f"""
SELECT spell_id, mana_cost::DOUBLE AS mana_cost, damage::DOUBLE AS damage,
       ({strip_sql("spell_name")} IS NOT DISTINCT FROM 'Молния')::INT AS label
FROM spells
"""

CLASS_COUNTS = "SELECT label, count(*) AS class_size FROM spell_samples WHERE label IS NOT NULL GROUP BY label"

CLASS_FEATURE_HISTOGRAMS = f"""
WITH points AS (
    SELECT label, feature, v FROM spell_samples UNPIVOT (v FOR feature IN (mana_cost, damage))
    WHERE label IS NOT NULL AND isfinite(v)
),
ranges AS (
    SELECT label, feature, if(min(v) < max(v), min(v), min(v) - 0.5) AS lo,
           if(min(v) < max(v), max(v), max(v) + 0.5) AS hi
    FROM points GROUP BY label, feature
),
counts AS (
    SELECT label, feature, least(floor(15 * (v - lo) / (hi - lo)), 14)::INT AS bin, count(*) AS n
    FROM points JOIN ranges USING (label, feature) GROUP BY ALL
)
SELECT label, feature, bin, lo + bin * (hi - lo) / 15 AS bin_low, lo + (bin + 1) * (hi - lo) / 15 AS bin_high,
       coalesce(n, 0) AS n_samples, class_size
FROM (SELECT *, unnest(range(15))::INT AS bin FROM ranges)
LEFT JOIN counts USING (label, feature, bin) JOIN ({CLASS_COUNTS}) USING (label)
"""

STANDARDIZE_FEATURES = f"""
WITH {SAMPLE_CTES}
SELECT sample_id, label,
       CASE WHEN isfinite(mana_cost) THEN (mana_cost - cost_mean) / cost_unit END AS mana_cost_z,
       CASE WHEN isfinite(damage) THEN (damage - damage_mean) / damage_unit END AS damage_z
FROM spell_samples, scaler
"""

DISCRIMINANT_CLASSIFIER = f"""
WITH {DISCRIMINANT_CTES}
SELECT sample_id, label, {DISCRIMINANT_SCORE} AS score, (score > 0.5)::INT AS prediction FROM usable, discriminant
"""

NEAREST_NEIGHBOR_CLASSIFIER = f"""
WITH {SAMPLE_CTES},
neighbours AS (
    SELECT q.sample_id, t.label FROM usable q, train t, scaler WHERE q.label IS NULL
    QUALIFY 5 >= row_number() OVER (
        PARTITION BY q.sample_id
        ORDER BY ((q.mana_cost - t.mana_cost) / cost_unit) ** 2 + ((q.damage - t.damage) / damage_unit) ** 2,
                 t.sample_id
    )
)
SELECT sample_id, avg(label) AS score, (avg(label) > 0.5)::INT AS prediction FROM neighbours GROUP BY sample_id
"""
