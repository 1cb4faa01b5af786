"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state directly.

The staged tables are registered as views under their own names.  Tests
run these statements with DuckDB and compare them with the Spark jobs.
"""

# Unicode white space, as matched by Java's (?U)\s.
_WHITE_SPACE = ("[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")

# Canonical place name of the text expression @X@: lower-case, strip
# % > & ! ' # ? *, collapse white space, fold á é í ó ú, trim, then
# upper-case each letter not preceded by a letter or digit.
_NORM = (
    "(SELECT CASE WHEN s IS NULL THEN NULL ELSE array_to_string(list_transform("
    "generate_series(1, length(s)), lambda i: CASE WHEN i > 1 AND "
    "regexp_matches(substr(s, i - 1, 1), '[\\pL\\p{Nd}]') THEN lower(substr(s, i, 1)) "
    "ELSE upper(substr(s, i, 1)) END), '') END FROM (SELECT trim(translate(regexp_replace("
    "regexp_replace(lower(@X@), '[%>&!''#?*]', '', 'g'), '" + _WHITE_SPACE + "+', ' ', 'g'), "
    "'áéíóú', 'aeiou')) AS s))"
)
# A plain decimal number with optional sign, exponent and surrounding spaces.
_NUMBER = "'\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*'"


def _norm(col: str) -> str:
    return _NORM.replace("@X@", col)


def _num(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, {_NUMBER}) THEN "
            f"CAST(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")


_CLEAN_MUNICIPIOS_BODY = f"""
SELECT nullif({_norm('Departamento')}, '') AS Departamento,
       nullif(Dep, '') AS Dep,
       nullif({_norm('Municipio')}, '') AS Municipio,
       nullif(Depmun, '') AS Depmun,
       {_num("replace(Superficie, ',', '.')")} AS Superficie,
       {_num('Poblacion')} AS Poblacion,
       {_num('Irural')} AS Irural,
       nullif(Region, '') AS Region
FROM municipios
"""

CLEAN_MUNICIPIOS_SQL = _CLEAN_MUNICIPIOS_BODY

REGISTRY_SHAPES_SQL = """
SELECT 'municipios' AS tabla, count(*) AS filas, CAST(8 AS INTEGER) AS columnas FROM municipios
UNION ALL
SELECT 'prestadores' AS tabla, count(*) AS filas, CAST(12 AS INTEGER) AS columnas FROM prestadores
"""

DEPARTMENT_REGION_CONFLICTS_SQL = """
SELECT Dep, count(*) AS n
FROM (SELECT DISTINCT nullif(Dep, '') AS Dep, nullif(Region, '') AS Region FROM municipios)
GROUP BY Dep
HAVING count(*) > 1
"""

CODE_PREFIX_VIOLATIONS_SQL = f"""
WITH m AS ({_CLEAN_MUNICIPIOS_BODY})
SELECT *, substr(Depmun, 1, 2) AS DepVal
FROM m
WHERE Depmun IS NOT NULL AND Dep IS NOT NULL AND substr(Depmun, 1, 2) <> Dep
"""

AUDIT_MUNICIPIOS_SQL = f"""
WITH m AS ({_CLEAN_MUNICIPIOS_BODY})
SELECT count(*) AS filas,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT Depmun FROM m)) AS depmun_repetidos,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT Departamento, Municipio FROM m))
         AS pares_repetidos,
       count(*) FILTER (WHERE Depmun IS NOT NULL AND Dep IS NOT NULL
                        AND substr(Depmun, 1, 2) <> Dep) AS prefijo_invalido,
       (SELECT count(*) FROM (SELECT Dep FROM (SELECT DISTINCT Dep, Region FROM m)
                              GROUP BY Dep HAVING count(*) > 1)) AS dep_multiregion
FROM m
"""

DIMENSION_NAME_PAIR_REPEATS_SQL = f"""
WITH m AS ({_CLEAN_MUNICIPIOS_BODY})
SELECT Departamento, Municipio, count(*) AS filas,
       count(DISTINCT coalesce(Depmun, chr(0))) AS codigos
FROM m
GROUP BY Departamento, Municipio
HAVING count(*) >= 2
"""


# Text of the Latin-1 bytes @B@: each byte value is the code point.
_LATIN1 = (
    "(CASE WHEN @B@ IS NULL THEN NULL ELSE array_to_string(list_transform("
    "range(octet_length(@B@)), lambda i: chr(CAST(('0x' || substr(hex(@B@), 2 * i + 1, 2)) "
    "AS INTEGER))), '') END)"
)


def _latin1(col: str) -> str:
    return _LATIN1.replace("@B@", col)


_CLEAN_PRESTADORES_BODY = f"""
WITH d AS (
  SELECT nullif({_norm(_latin1('depa_nombre'))}, '') AS depa,
         nullif({_norm(_latin1('muni_nombre'))}, '') AS muni_nombre,
         nullif(codigo_habilitacion, '') AS codigo_habilitacion,
         nullif(nits_nit, '') AS nits_nit,
         nullif({_latin1('razon_social')}, '') AS razon_social,
         nullif({_latin1('clpr_nombre')}, '') AS clpr_nombre,
         nullif(nivel, '') AS nivel,
         nullif(caracter, '') AS caracter,
         nullif(fecha_radicacion, '') AS fecha_radicacion,
         nullif(fecha_vencimiento, '') AS fecha_vencimiento,
         nullif(clase_persona, '') AS clase_persona,
         nullif({_latin1('naju_nombre')}, '') AS naju_nombre
  FROM prestadores)
SELECT CASE depa WHEN 'Cali' THEN 'Valle Del Cauca' WHEN 'Buenaventura' THEN 'Valle Del Cauca'
                 WHEN 'Barranquilla' THEN 'Atlantico' WHEN 'Santa Marta' THEN 'Magdalena'
                 WHEN 'Cartagena' THEN 'Bolivar' ELSE depa END AS depa_nombre,
       muni_nombre, codigo_habilitacion, nits_nit, razon_social, clpr_nombre, nivel, caracter,
       fecha_radicacion, fecha_vencimiento, clase_persona, naju_nombre
FROM d
"""

CLEAN_PRESTADORES_SQL = _CLEAN_PRESTADORES_BODY

PROVIDER_CLASS_FREQUENCY_SQL = f"""
SELECT {_latin1('clpr_nombre')} AS clpr_nombre, count(*) AS n
FROM prestadores
GROUP BY 1
"""

TAX_ID_NAME_CONFLICTS_SQL = f"""
WITH p AS ({_CLEAN_PRESTADORES_BODY}),
pairs AS (SELECT DISTINCT nits_nit, razon_social FROM p)
SELECT a.nits_nit, a.razon_social, b.n
FROM pairs a
JOIN (SELECT nits_nit, count(*) AS n FROM pairs GROUP BY nits_nit) b
  ON a.nits_nit IS NOT DISTINCT FROM b.nits_nit
WHERE b.n >= 2
"""

ENTITY_SITE_COUNTS_SQL = f"""
WITH p AS ({_CLEAN_PRESTADORES_BODY})
SELECT nits_nit, count(*) AS sedes, count(DISTINCT codigo_habilitacion) AS codigos,
       count(DISTINCT coalesce(razon_social, chr(0))) AS razones
FROM p
GROUP BY nits_nit
"""

AUDIT_PRESTADORES_SQL = f"""
WITH p AS ({_CLEAN_PRESTADORES_BODY}),
pairs AS (SELECT DISTINCT nits_nit, razon_social FROM p),
per_nit AS (SELECT nits_nit, count(*) AS k FROM pairs GROUP BY nits_nit)
SELECT count(*) AS filas,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT codigo_habilitacion FROM p))
         AS codigo_repetidos,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT nits_nit FROM p)) AS nit_repetidos,
       (SELECT count(*) FROM pairs a JOIN per_nit b ON a.nits_nit IS NOT DISTINCT FROM b.nits_nit
        WHERE b.k > 1) AS nit_multirazon,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS filas_repetidas
FROM p
"""

REPEATED_TAX_ID_ROWS_SQL = f"""
WITH p AS ({_CLEAN_PRESTADORES_BODY})
SELECT p.*, c.n
FROM p
JOIN (SELECT nits_nit, count(*) AS n FROM p GROUP BY nits_nit) c
  ON p.nits_nit IS NOT DISTINCT FROM c.nits_nit
WHERE c.n >= 2
"""

NORMALIZE_PLACE_NAMES_SQL = f"""
WITH raw AS (
  SELECT Departamento AS crudo FROM municipios
  UNION SELECT Municipio FROM municipios
  UNION SELECT {_latin1('depa_nombre')} FROM prestadores
  UNION SELECT {_latin1('muni_nombre')} FROM prestadores)
SELECT crudo, nullif({_norm('crudo')}, '') AS limpio
FROM raw
"""


def _chars(x: str) -> str:
    return f"list_distinct(string_split({x}, ''))"


def _jaccard(a: str, b: str) -> str:
    union = f"len(list_distinct(list_concat({_chars(a)}, {_chars(b)})))"
    inter = f"len(list_intersect({_chars(a)}, {_chars(b)}))"
    return f"(CASE WHEN {union} = 0 THEN 0.0 ELSE 1.0 - {inter} / {union} END)"


# Linkage by definition, for checking the jobs on small tables: exact
# null-safe match, else the nearest registry pair found by scoring all
# pairs (rounded score, then smallest Depmun, then names).  The Spark jobs
# never score all pairs.
_LINKED_CTES = f"""
p AS ({_CLEAN_PRESTADORES_BODY}),
m AS ({_CLEAN_MUNICIPIOS_BODY}),
mp AS (SELECT Departamento, Municipio, min(Depmun) AS k FROM m
       WHERE Departamento IS NOT NULL AND Municipio IS NOT NULL GROUP BY 1, 2),
mn AS (SELECT DISTINCT Departamento, Municipio FROM m),
pp AS (SELECT DISTINCT depa_nombre, muni_nombre FROM p),
un AS (SELECT * FROM pp WHERE NOT EXISTS (
         SELECT 1 FROM mn WHERE mn.Departamento IS NOT DISTINCT FROM pp.depa_nombre
                            AND mn.Municipio IS NOT DISTINCT FROM pp.muni_nombre)),
sc AS (SELECT u.depa_nombre, u.muni_nombre, mp.Departamento, mp.Municipio, mp.k,
              ({_jaccard('u.depa_nombre', 'mp.Departamento')}
               + {_jaccard('u.muni_nombre', 'mp.Municipio')}) / 2 AS d
       FROM un u CROSS JOIN mp
       WHERE u.depa_nombre IS NOT NULL AND u.muni_nombre IS NOT NULL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (
           PARTITION BY depa_nombre, muni_nombre
           ORDER BY round(d, 12), k NULLS LAST, Departamento, Municipio) AS r FROM sc)
         WHERE r = 1),
cw AS (SELECT u.depa_nombre, u.muni_nombre, b.Departamento, b.Municipio, b.d AS distProm
       FROM un u LEFT JOIN best b ON u.depa_nombre IS NOT DISTINCT FROM b.depa_nombre
                                 AND u.muni_nombre IS NOT DISTINCT FROM b.muni_nombre),
ex AS (SELECT p.*, m.Dep, m.Depmun, m.Superficie, m.Poblacion, m.Irural, m.Region,
              'Exacto' AS tCruce
       FROM p JOIN m ON p.depa_nombre IS NOT DISTINCT FROM m.Departamento
                    AND p.muni_nombre IS NOT DISTINCT FROM m.Municipio),
rp AS (SELECT cw.Departamento AS depa_nombre, cw.Municipio AS muni_nombre,
              p.codigo_habilitacion, p.nits_nit, p.razon_social, p.clpr_nombre, p.nivel,
              p.caracter, p.fecha_radicacion, p.fecha_vencimiento, p.clase_persona,
              p.naju_nombre, m.Dep, m.Depmun, m.Superficie, m.Poblacion, m.Irural, m.Region,
              'Distancia' AS tCruce
       FROM p JOIN cw ON p.depa_nombre IS NOT DISTINCT FROM cw.depa_nombre
                     AND p.muni_nombre IS NOT DISTINCT FROM cw.muni_nombre
       LEFT JOIN m ON m.Departamento = cw.Departamento AND m.Municipio = cw.Municipio),
lk AS (SELECT *, count(*) OVER (PARTITION BY nits_nit) AS no_sedes
       FROM (SELECT * FROM ex UNION ALL SELECT * FROM rp)),
reached AS (SELECT DISTINCT depa_nombre AS d, muni_nombre AS mu FROM ex
            UNION SELECT Departamento, Municipio FROM cw WHERE Departamento IS NOT NULL),
muni_no AS (SELECT * FROM m WHERE NOT EXISTS (
              SELECT 1 FROM reached WHERE reached.d IS NOT DISTINCT FROM m.Departamento
                                      AND reached.mu IS NOT DISTINCT FROM m.Municipio)),
rows AS (SELECT DISTINCT Region, depa_nombre, muni_nombre, Depmun, Poblacion,
                count(*) OVER (PARTITION BY Region, depa_nombre, muni_nombre, Depmun) AS Prestadores
         FROM lk
         UNION ALL
         SELECT Region, Departamento, Municipio, Depmun, Poblacion, 0 FROM muni_no),
reg AS (SELECT Region,
               count(DISTINCT Depmun) + max(CASE WHEN Depmun IS NULL THEN 1 ELSE 0 END) AS nMun,
               CAST(sum(Prestadores) AS BIGINT) AS PrestadoresR,
               CASE WHEN count(Poblacion) = count(*) THEN sum(Poblacion) END AS PoblacionR
        FROM rows GROUP BY Region),
regi AS (SELECT *, CASE WHEN PrestadoresR = 0 THEN NULL ELSE PoblacionR / PrestadoresR END
                     AS IndicadorR FROM reg)
"""

EXACT_MATCHES_SQL = f"WITH {_LINKED_CTES} SELECT * FROM ex"

UNMATCHED_PROVIDERS_SQL = f"""
WITH {_LINKED_CTES}
SELECT p.* FROM p JOIN un ON p.depa_nombre IS NOT DISTINCT FROM un.depa_nombre
                         AND p.muni_nombre IS NOT DISTINCT FROM un.muni_nombre
"""

NAME_CROSSWALK_SQL = f"WITH {_LINKED_CTES} SELECT * FROM cw"

REPAIRED_PROVIDERS_SQL = f"WITH {_LINKED_CTES} SELECT * FROM rp"

LINK_PROVIDERS_SQL = f"WITH {_LINKED_CTES} SELECT * FROM lk"

MUNICIPALITIES_WITHOUT_PROVIDERS_SQL = f"WITH {_LINKED_CTES} SELECT * FROM muni_no"

MUNICIPALITY_PROVIDER_COUNTS_SQL = f"""
WITH {_LINKED_CTES}
SELECT Region, depa_nombre, muni_nombre, Depmun, Poblacion, CAST(Prestadores AS BIGINT) AS Prestadores,
       CASE WHEN Prestadores = 0 THEN NULL ELSE Poblacion / Prestadores END AS Indicador
FROM rows
"""

REGION_INDICATOR_SQL = f"""
WITH {_LINKED_CTES}
SELECT Region, nMun, PrestadoresR, PoblacionR, IndicadorR,
       CAST(row_number() OVER (ORDER BY IndicadorR NULLS LAST, Region NULLS LAST) AS INTEGER)
         AS orden
FROM regi
"""

DEPARTMENT_INDICATOR_SQL = f"""
WITH {_LINKED_CTES},
dep AS (SELECT Region, depa_nombre, CAST(sum(Prestadores) AS BIGINT) AS PrestadoresD,
               CASE WHEN count(Poblacion) = count(*) THEN sum(Poblacion) END AS PoblacionD
        FROM rows GROUP BY Region, depa_nombre)
SELECT d.Region, d.depa_nombre, d.PrestadoresD, d.PoblacionD,
       CASE WHEN d.PrestadoresD = 0 THEN NULL ELSE d.PoblacionD / d.PrestadoresD END AS IndicadorD,
       r.nMun, r.PrestadoresR, r.PoblacionR, r.IndicadorR,
       CAST(row_number() OVER (ORDER BY d.Region NULLS LAST,
            CASE WHEN d.PrestadoresD = 0 THEN NULL ELSE d.PoblacionD / d.PrestadoresD END NULLS LAST,
            d.depa_nombre NULLS LAST) AS INTEGER) AS orden
FROM dep d LEFT JOIN regi r ON d.Region IS NOT DISTINCT FROM r.Region
"""

LINK_MATCH_SUMMARY_SQL = f"""
WITH {_LINKED_CTES}
SELECT tCruce, count(*) AS filas,
       count(DISTINCT (depa_nombre, muni_nombre)) AS pares,
       count(*) FILTER (WHERE Depmun IS NULL) AS sin_municipio
FROM lk GROUP BY tCruce
"""

SITES_PER_ENTITY_DISTRIBUTION_SQL = f"""
WITH {_LINKED_CTES}
SELECT no_sedes, count(*) AS n FROM lk GROUP BY no_sedes
"""

# Municipality table (one row per place keys) with its size band and the
# band's quartile fence.
_SEGMENT_CTES = _LINKED_CTES + """,
mt AS (SELECT Region, depa_nombre, muni_nombre, Depmun, min(Poblacion) AS Poblacion,
              count(*) AS Prestadores, min(Poblacion) / count(*) AS Indicador
       FROM lk GROUP BY Region, depa_nombre, muni_nombre, Depmun),
sg AS (SELECT *, CASE WHEN Poblacion > -1 AND Poblacion <= 50000 THEN '(0-50k]'
                      WHEN Poblacion > 50000 AND Poblacion <= 100000 THEN '(50k-100k]'
                      WHEN Poblacion > 100000 AND Poblacion <= 200000 THEN '(100k-200k]'
                      WHEN Poblacion > 200000 AND Poblacion <= 20000000 THEN '200k+' END AS cat_tam
       FROM mt),
fe AS (SELECT cat_tam, count(Indicador) AS n,
              quantile_cont(Indicador, 0.25) AS Q1, quantile_cont(Indicador, 0.75) AS Q3
       FROM sg GROUP BY cat_tam),
fz AS (SELECT *, Q3 - Q1 AS IQR, Q3 + 1.5 * (Q3 - Q1) AS cerca FROM fe),
sf AS (SELECT sg.*, CASE WHEN sg.Indicador IS NULL THEN NULL
                         WHEN sg.Indicador > fz.cerca THEN 'Atípico' ELSE 'No atípico' END
                      AS indOutlier
       FROM sg LEFT JOIN fz ON sg.cat_tam IS NOT DISTINCT FROM fz.cat_tam)
"""

BAND_QUARTILE_FENCES_SQL = f"""
WITH {_SEGMENT_CTES}
SELECT fz.cat_tam, fz.n, fz.Q1, fz.Q3, fz.IQR, fz.cerca,
       (SELECT count(*) FROM sg WHERE sg.cat_tam IS NOT DISTINCT FROM fz.cat_tam
                                  AND sg.Indicador > fz.cerca) AS atipicos
FROM fz
"""

TOP_INDICATOR_PER_BAND_SQL = f"""
WITH {_SEGMENT_CTES}
SELECT cat_tam, CAST(rango AS INTEGER) AS rango, Region, depa_nombre, muni_nombre, Depmun,
       Indicador, indOutlier
FROM (SELECT *, row_number() OVER (PARTITION BY cat_tam ORDER BY Indicador DESC NULLS LAST,
                                   Depmun ASC NULLS LAST, muni_nombre ASC NULLS LAST) AS rango
      FROM sf)
WHERE rango <= 2
"""


def _box_sql(group: str, table: str) -> str:
    return f"""
WITH {_SEGMENT_CTES},
v AS (SELECT {group} AS g, Indicador AS x FROM {table} WHERE Indicador IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS mediana,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.g AS {group}, f.n, f.q1, f.mediana, f.q3,
       min(v.x) FILTER (WHERE v.x >= f.lo) AS bigote_inf,
       max(v.x) FILTER (WHERE v.x <= f.hi) AS bigote_sup,
       count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS atipicos
FROM f JOIN v ON f.g IS NOT DISTINCT FROM v.g
GROUP BY f.g, f.n, f.q1, f.mediana, f.q3
"""


REGION_BOX_SUMMARY_SQL = _box_sql("Region", "mt")
BAND_BOX_SUMMARY_SQL = _box_sql("cat_tam", "sg")

MUNICIPALITY_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH {_LINKED_CTES}
SELECT Region, depa_nombre, muni_nombre, Depmun,
       count(DISTINCT Poblacion) + max(CASE WHEN Poblacion IS NULL THEN 1 ELSE 0 END) AS n_poblacion,
       count(DISTINCT Irural) + max(CASE WHEN Irural IS NULL THEN 1 ELSE 0 END) AS n_irural,
       count(DISTINCT Superficie) + max(CASE WHEN Superficie IS NULL THEN 1 ELSE 0 END)
         AS n_superficie
FROM lk GROUP BY Region, depa_nombre, muni_nombre, Depmun
HAVING n_poblacion > 1 OR n_irural > 1 OR n_superficie > 1
"""


# Columns of the linked base, in output order.
_LINKED_COLUMNS = ['depa_nombre', 'muni_nombre', 'codigo_habilitacion', 'nits_nit', 'razon_social', 'clpr_nombre', 'nivel', 'caracter', 'fecha_radicacion', 'fecha_vencimiento', 'clase_persona', 'naju_nombre', 'Dep', 'Depmun', 'Superficie', 'Poblacion', 'Irural', 'Region', 'tCruce', 'no_sedes']

LINKED_NULL_PROFILE_SQL = f"""
WITH {_LINKED_CTES},
nc AS (SELECT CAST(count(*) FILTER (WHERE depa_nombre IS NULL) AS BIGINT) AS depa_nombre,
                CAST(count(*) FILTER (WHERE muni_nombre IS NULL) AS BIGINT) AS muni_nombre,
                CAST(count(*) FILTER (WHERE codigo_habilitacion IS NULL) AS BIGINT) AS codigo_habilitacion,
                CAST(count(*) FILTER (WHERE nits_nit IS NULL) AS BIGINT) AS nits_nit,
                CAST(count(*) FILTER (WHERE razon_social IS NULL) AS BIGINT) AS razon_social,
                CAST(count(*) FILTER (WHERE clpr_nombre IS NULL) AS BIGINT) AS clpr_nombre,
                CAST(count(*) FILTER (WHERE nivel IS NULL) AS BIGINT) AS nivel,
                CAST(count(*) FILTER (WHERE caracter IS NULL) AS BIGINT) AS caracter,
                CAST(count(*) FILTER (WHERE fecha_radicacion IS NULL) AS BIGINT) AS fecha_radicacion,
                CAST(count(*) FILTER (WHERE fecha_vencimiento IS NULL) AS BIGINT) AS fecha_vencimiento,
                CAST(count(*) FILTER (WHERE clase_persona IS NULL) AS BIGINT) AS clase_persona,
                CAST(count(*) FILTER (WHERE naju_nombre IS NULL) AS BIGINT) AS naju_nombre,
                CAST(count(*) FILTER (WHERE Dep IS NULL) AS BIGINT) AS Dep,
                CAST(count(*) FILTER (WHERE Depmun IS NULL) AS BIGINT) AS Depmun,
                CAST(count(*) FILTER (WHERE Superficie IS NULL) AS BIGINT) AS Superficie,
                CAST(count(*) FILTER (WHERE Poblacion IS NULL) AS BIGINT) AS Poblacion,
                CAST(count(*) FILTER (WHERE Irural IS NULL) AS BIGINT) AS Irural,
                CAST(count(*) FILTER (WHERE Region IS NULL) AS BIGINT) AS Region,
                CAST(count(*) FILTER (WHERE tCruce IS NULL) AS BIGINT) AS tCruce,
                CAST(count(*) FILTER (WHERE no_sedes IS NULL) AS BIGINT) AS no_sedes
       FROM lk)
SELECT columna, nulos
FROM (UNPIVOT nc ON COLUMNS(*) INTO NAME columna VALUE nulos)
WHERE nulos > 0
"""

LINK_RECONCILIATION_SQL = f"""
WITH {_LINKED_CTES}
SELECT 'distancia_filas' AS chequeo,
       (SELECT count(*) FROM p JOIN un ON p.depa_nombre IS NOT DISTINCT FROM un.depa_nombre
                                     AND p.muni_nombre IS NOT DISTINCT FROM un.muni_nombre)
         AS esperado,
       (SELECT count(*) FROM lk WHERE tCruce = 'Distancia') AS real
UNION ALL
SELECT 'total_filas', (SELECT count(*) FROM p), (SELECT count(*) FROM lk)
UNION ALL
SELECT 'columnas_extra', 0, 0
"""

LINK_RECONCILIATION_SQL = f"""
SELECT chequeo, CAST(esperado AS BIGINT) AS esperado, CAST(real AS BIGINT) AS real,
       esperado = real AS ok
FROM ({LINK_RECONCILIATION_SQL})
"""
