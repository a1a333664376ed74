"""Building blocks of the SQL that states what each query returns.

The SQL runs in DuckDB over the input tables registered as views under their
own names; tests compare each Spark query with it.  The dense head is written
out in plain SQL: one dot product per (embedding row, layer-1 unit).
"""

FEATURE_LIST = ", ".join(f"feat_{i}" for i in range(512))

# White space as Python's str.strip sees it, as an RE2 character class.
WS_CLASS = (r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def clean_sql(col: str) -> str:
    return f"replace(replace({strip_sql(col)}, '.jpg', ''), '.png', '')"


def image_id_sql(col: str) -> str:
    return f"regexp_replace({col}, '\\.jpg|\\.png', '', 'g')"


def half_up_sql(num: str, den: str, digits: int = 4, scale: int = 1) -> str:
    """``scale * num / den`` rounded half up in exact integer arithmetic."""
    f = scale * 10 ** digits
    return (f"CASE WHEN ({den}) > 0 THEN CAST((CAST({num} AS BIGINT) * {2 * f} + ({den})) "
            f"// (2 * ({den})) AS DOUBLE) / {float(10 ** digits)} END")


# Parsed fraud flag of idlabel.isfraud: trimmed, case ignored.
FLAG_SQL = (f"CASE WHEN lower({strip_sql('isfraud')}) IN ('t', 'true', 'y', 'yes', '1') THEN 1 "
            f"WHEN lower({strip_sql('isfraud')}) IN ('f', 'false', 'n', 'no', '0') THEN 0 END")

# Scored embedding rows: rid (row identity), id, margin, probability, label.
SCORED_CTE = f"""
fc1 AS (SELECT unit, CAST(bias AS DOUBLE) AS bias, CAST(weights AS DOUBLE[]) AS w
        FROM head_weights WHERE layer = 1),
fc2 AS (SELECT CAST(bias AS DOUBLE) AS bias, CAST(weights AS DOUBLE[]) AS w
        FROM head_weights WHERE layer = 2),
feats AS (SELECT row_number() OVER () AS rid, id, CAST([{FEATURE_LIST}] AS DOUBLE[]) AS x
          FROM clip_features),
margins AS (SELECT f.rid, any_value(f.id) AS id,
                   any_value(fc2.bias) + sum(fc2.w[fc1.unit + 1]
                       * greatest(0.0, fc1.bias + list_dot_product(f.x, fc1.w))) AS margin
            FROM feats f CROSS JOIN fc1 CROSS JOIN fc2 GROUP BY f.rid),
scored AS (SELECT rid, id, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
                  CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1 ELSE 0 END AS label
           FROM margins)"""

# Narrow truth: (id, label, fraudpattern).
NARROW_TRUTH_CTE = f"""
narrow AS (SELECT id, {FLAG_SQL} AS label, fraudpattern FROM idlabel WHERE id IS NOT NULL
           UNION ALL
           SELECT id, 0 AS label, CAST(NULL AS VARCHAR) AS fraudpattern FROM idmeta
           WHERE id IS NOT NULL)"""

# Rows of both exports with their holder attributes, joined to scores.
PREDICTIONS_CTE = f"""{SCORED_CTE},
truth AS (SELECT id, ethnicity, class, eye_color FROM idlabel
          UNION ALL SELECT id, ethnicity, class, eye_color FROM idmeta),
preds AS (SELECT s.id, s.probability, s.label, t.ethnicity, t.class, t.eye_color
          FROM scored s JOIN truth t ON s.id = t.id)"""

# Cleaned truth keys: isfraud 0 when the id is listed as genuine, else 1.
KEYS_CTE = f"""
keys AS (SELECT key, 1 - max(is_genuine) AS isfraud FROM (
           SELECT {clean_sql('id')} AS key, 0 AS is_genuine FROM idlabel
           UNION ALL SELECT {clean_sql('id')} AS key, 1 AS is_genuine FROM idmeta)
         WHERE key IS NOT NULL GROUP BY key)"""

# Labelled, scored embedding rows.
LABELLED_SCORED_CTE = f"""{SCORED_CTE},{KEYS_CTE},
labelled AS (SELECT s.rid, {strip_sql('s.id')} AS id, k.isfraud, s.margin, s.probability, s.label
             FROM scored s JOIN keys k ON {strip_sql('s.id')} = k.key)"""
