"""Review lists of values that are probably meant to be the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions import norm, real_date, strip_ws
from vaxlake.operators.similar import nearest_texts, one_edit_pairs, places_within
from vaxlake.plans import duck
from vaxlake.plans.reports import UNMAPPED_LOOKUP_VALUES_SQL, facility_coordinate_checks, unmapped_lookup_values
from vaxlake.sources.tables import SourceTables

D = duck


def mistyped_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doses of one day, facility and dose number whose person IDs differ in one character."""
    group = ["fecha", "unicodigo", "dosis_aplicada"]
    doses = SourceTables(spark, source_dir).dosis_covid.select(
        real_date("fecha_aplicacion").alias("fecha"), "unicodigo", "dosis_aplicada", norm("num_iden").alias("num_iden"))
    ids = doses.dropna().where("num_iden != ''").groupBy(*group, "num_iden").agg(F.count("*").alias("filas"))
    return one_edit_pairs(ids, group, "num_iden", "filas")


MISTYPED_ID_DUPLICATES_SQL = f"""
with i as (
  select {D.real_date('fecha_aplicacion')} as fecha, unicodigo, dosis_aplicada, {D.norm('num_iden')} as num_iden, count(*) as filas
  from dosis_covid group by all)
select a.fecha, a.unicodigo, a.dosis_aplicada, a.num_iden as num_iden_a, b.num_iden as num_iden_b, a.filas as filas_a, b.filas as filas_b
from i a join i b on a.fecha = b.fecha and a.unicodigo = b.unicodigo and a.dosis_aplicada = b.dosis_aplicada and a.num_iden < b.num_iden
where a.num_iden <> '' and levenshtein(a.num_iden, b.num_iden) = 1
"""


def suggest_lookup_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most similar mapped value for each value that its lookup doesn't map."""
    lookup = SourceTables(spark, source_dir).homologacion.select(
        "catalogo", F.upper(strip_ws("valor_original")).alias("sugerencia"), strip_ws("valor_homologado").alias("valor_homologado"))
    unmapped = unmapped_lookup_values(spark, source_dir)
    nearest = nearest_texts(unmapped, lookup, "catalogo", "valor", "sugerencia")
    mapped = lookup.groupBy("catalogo", "sugerencia").agg(F.min("valor_homologado").alias("valor_homologado"))
    found = unmapped.join(nearest, ["catalogo", "valor"], "left").join(mapped, ["catalogo", "sugerencia"], "left")
    return found.select("catalogo", "valor", "filas", "sugerencia", "valor_homologado", F.coalesce("parecido", F.lit(0.0)).alias("parecido"))


def _pieces_sql(text: str) -> str:
    padded = f"' ' || strip_accents({text}) || ' '"
    return f"list_distinct(list_transform(range(1, greatest(length({padded}) - 1, 1)), lambda i: substr({padded}, i, 3)))"


SUGGEST_LOOKUP_VALUES_SQL = f"""
with u as ({UNMAPPED_LOOKUP_VALUES_SQL}),
c as (select catalogo, upper({D.strip('valor_original')}) as s, min({D.strip('valor_homologado')}) as h from homologacion group by 1, 2),
p as (select u.*, c.s, c.h, len(list_intersect({_pieces_sql('u.valor')}, {_pieces_sql('c.s')})) as k,
             len({_pieces_sql('u.valor')}) + len({_pieces_sql('c.s')}) as n from u left join c on u.catalogo = c.catalogo),
r as (select *, case when k > 0 then k / (n - k) else 0 end as q from p)
select catalogo, valor, filas, case when q > 0 then s end as sugerencia, case when q > 0 then h end as valor_homologado, q as parecido
from (select *, row_number() over (partition by catalogo, valor order by q desc, s) as rn from r) where rn = 1
"""


def facilities_at_one_place(spark: SparkSession, source_dir: str, metres: float = 500.0) -> DataFrame:
    """Catalogue codes that lie close together, with the doses recorded under each."""
    src = SourceTables(spark, source_dir)
    wrong = facility_coordinate_checks(spark, source_dir).select("uni_codigo", "latgps", "longps").distinct()
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"w.{c}")) for c in wrong.columns]
    good = src.establecimiento.select(*wrong.columns).distinct().alias("f").join(wrong.alias("w"), same, "left_anti")
    doses = src.dosis_covid.groupBy("unicodigo").agg(F.count("*").alias("n"))
    near = places_within(good, metres, "uni_codigo", "latgps", "longps").withColumnsRenamed({"uni_codigo_a": "codigo_a", "uni_codigo_b": "codigo_b"})
    for side in "ab":
        near = near.join(doses.withColumnsRenamed({"unicodigo": f"codigo_{side}", "n": f"dosis_{side}"}), f"codigo_{side}", "left")
    return near.select("codigo_a", "codigo_b", "metros", *[F.coalesce(f"dosis_{side}", F.lit(0)).cast("long").alias(f"dosis_{side}") for side in "ab"])


FACILITIES_AT_ONE_PLACE_SQL = """
with e as (select distinct uni_codigo as c, radians(latgps) as y, radians(longps) as x from establecimiento
           where latgps between -5.1 and 1.6 and longps between -92.1 and -75.1),
d as (select unicodigo, count(*) as n from dosis_covid group by 1),
p as (select a.c as codigo_a, b.c as codigo_b, min(2 * 6371008.8 * asin(sqrt(
        pow(sin((b.y - a.y) / 2), 2) + cos(a.y) * cos(b.y) * pow(sin((b.x - a.x) / 2), 2)))) as metros
      from e a join e b on a.c < b.c group by 1, 2)
select codigo_a, codigo_b, metros, coalesce(da.n, 0) as dosis_a, coalesce(db.n, 0) as dosis_b
from p left join d da on da.unicodigo = codigo_a left join d db on db.unicodigo = codigo_b where metros <= 500
"""
