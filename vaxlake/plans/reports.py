"""Reports over the raw COVID dose table: counts, coverage, quality and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.functions import (
    calendar_date,
    dose_number,
    is_national,
    luhn_valid10,
    norm,
    pad_if_digits,
    pad_if_national,
    real_date,
    sanitize_id,
)
from vaxlake.functions.dates import SENTINEL_DATE
from vaxlake.operators.graph import connected_components
from vaxlake.operators.lookups import homologation, map_vaccine
from vaxlake.operators.quality import keep_first_by_key
from vaxlake.operators.registry import registry_sex
from vaxlake.operators.persons import dose_facts, id_as_number, person_id, with_province
from vaxlake.operators.sequences import prefix_max_before
from vaxlake.plans import duck
from vaxlake.sources.lake import filter_window
from vaxlake.sources.tables import SourceTables

D = duck
PERSON_SQL = f"nullif({D.norm('num_iden')}, '')"


def _count(cond=None):
    return F.count(F.lit(1)) if cond is None else F.count(F.when(cond, 1))


# -- windows and simple counts -------------------------------------------------

def count_doses_in_window(spark: SparkSession, source_dir: str, since: str = "2021-06-01",
                          until: str = "2021-12-31") -> DataFrame:
    """Doses whose date-given timestamp lies between since and until midnights, inclusive."""
    ev = SourceTables(spark, source_dir).dosis_covid
    return filter_window(ev, "fecha_aplicacion", since, until).agg(_count().alias("total_count"))


COUNT_DOSES_IN_WINDOW_SQL = """
select count(*) as total_count from dosis_covid
where fecha_aplicacion between TIMESTAMP '2021-06-01 00:00:00' and TIMESTAMP '2021-12-31 00:00:00'
"""


def covid_doses_before_birth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doses dated strictly before the recorded birth date (sentinels and NULLs ignored)."""
    ev = SourceTables(spark, source_dir).dosis_covid
    a, b = real_date("fecha_aplicacion"), real_date("fecha_nacimiento")
    return ev.where(a < b).select(
        "id_vac_depu", "num_iden", a.alias("fecha_aplicacion"), b.alias("fecha_nacimiento"),
        F.datediff(b, a).cast("long").alias("dias"),
    )


COVID_DOSES_BEFORE_BIRTH_SQL = f"""
select id_vac_depu, num_iden, {D.real_date('fecha_aplicacion')} as fecha_aplicacion,
       {D.real_date('fecha_nacimiento')} as fecha_nacimiento,
       date_diff('day', {D.real_date('fecha_aplicacion')}, {D.real_date('fecha_nacimiento')}) as dias
from dosis_covid
where {D.real_date('fecha_aplicacion')} < {D.real_date('fecha_nacimiento')}
"""


def daily_doses_by_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doses and distinct people per raw facility code and day."""
    ev = SourceTables(spark, source_dir).dosis_covid
    return daily_doses(ev)


def daily_doses(ev: DataFrame) -> DataFrame:
    """Doses and distinct people per raw facility code and real calendar day of ``ev``."""
    d = real_date("fecha_aplicacion")
    return (
        ev.where(d.isNotNull())
        .groupBy("unicodigo", d.alias("fecha"))
        .agg(_count().alias("dosis"), F.count_distinct(person_id()).alias("personas"))
    )


DAILY_DOSES_BY_FACILITY_SQL = f"""
select unicodigo, {D.real_date('fecha_aplicacion')} as fecha, count(*) as dosis,
       count(distinct {PERSON_SQL}) as personas
from dosis_covid where {D.real_date('fecha_aplicacion')} is not null
group by 1, 2
"""


def vaccinator_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doses and distinct facilities per cleaned vaccinator ID and day."""
    ev = SourceTables(spark, source_dir).dosis_covid
    d = real_date("fecha_aplicacion")
    vac = norm(sanitize_id("iden_profesional_aplica"))
    return (
        ev.where(d.isNotNull() & vac.isNotNull() & (vac != ""))
        .groupBy(vac.alias("iden_profesional"), d.alias("fecha"))
        .agg(_count().alias("dosis"), F.count_distinct("unicodigo").alias("establecimientos"))
    )


VACCINATOR_DAILY_LOAD_SQL = f"""
select {D.norm("translate(iden_profesional_aplica, ':\"''', '')")} as iden_profesional,
       {D.real_date('fecha_aplicacion')} as fecha, count(*) as dosis,
       count(distinct unicodigo) as establecimientos
from dosis_covid
where {D.real_date('fecha_aplicacion')} is not null
  and nullif({D.norm("translate(iden_profesional_aplica, ':\"''', '')")}, '') is not null
group by 1, 2
"""


def lot_usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalised lot: doses, facilities, vaccine names, first and last real date."""
    ev = SourceTables(spark, source_dir).dosis_covid
    lot = norm("lote_vacuna")
    name = norm("nombre_vacuna")
    d = real_date("fecha_aplicacion")
    return (
        ev.where(lot.isNotNull() & (lot != ""))
        .groupBy(lot.alias("lote"))
        .agg(
            _count().alias("dosis"),
            F.count_distinct("unicodigo").alias("establecimientos"),
            F.count_distinct(F.when(name != "", name)).alias("nombres"),
            F.min(d).alias("primera_fecha"),
            F.max(d).alias("ultima_fecha"),
        )
    )


LOT_USAGE_SUMMARY_SQL = f"""
select {D.norm('lote_vacuna')} as lote, count(*) as dosis, count(distinct unicodigo) as establecimientos,
       count(distinct nullif({D.norm('nombre_vacuna')}, '')) as nombres,
       min({D.real_date('fecha_aplicacion')}) as primera_fecha,
       max({D.real_date('fecha_aplicacion')}) as ultima_fecha
from dosis_covid where nullif({D.norm('lote_vacuna')}, '') is not null
group by 1
"""


def dose_quality_by_system(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing IDs, national IDs and their validity, sentinel and missing dates, births after doses."""
    ev = SourceTables(spark, source_dir).dosis_covid
    i, t = norm("num_iden"), norm("tipo_iden")
    national = is_national(t) & i.isNotNull() & (i != "")
    a, b = calendar_date("fecha_aplicacion"), calendar_date("fecha_nacimiento")
    s = F.lit(SENTINEL_DATE)
    return ev.groupBy("sistema").agg(
        _count().alias("filas"),
        _count(i.isNull() | (i == "")).alias("sin_identificacion"),
        _count(national).alias("cedulas"),
        _count(national & luhn_valid10(pad_if_national(i, t))).alias("cedulas_validas"),
        _count(a == s).alias("fecha_centinela"),
        _count(F.col("fecha_aplicacion").isNull()).alias("fecha_nula"),
        _count((a != s) & (b != s) & (b > a)).alias("nacimiento_posterior"),
    )


DOSE_QUALITY_BY_SYSTEM_SQL = f"""
with x as (select sistema, {D.norm('num_iden')} as i, {D.norm('tipo_iden')} as t,
                  cast(fecha_aplicacion as date) as a, cast(fecha_nacimiento as date) as b from dosis_covid)
select sistema, count(*) as filas,
       count(*) filter (where i is null or i = '') as sin_identificacion,
       count(*) filter (where t = 'CÉDULA DE IDENTIDAD' and i <> '') as cedulas,
       count(*) filter (where t = 'CÉDULA DE IDENTIDAD' and i <> '' and {D.luhn10(D.pad_national('i', 't'))})
         as cedulas_validas,
       count(*) filter (where a = {D.SENTINEL}) as fecha_centinela,
       count(*) filter (where a is null) as fecha_nula,
       count(*) filter (where a <> {D.SENTINEL} and b <> {D.SENTINEL} and b > a) as nacimiento_posterior
from x group by sistema
"""


# -- dose sequences ---------------------------------------------------------------

def cumulative_persons_by_dose(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each dose number and day: people reaching it for the first time, and the running total."""
    facts = dose_facts(SourceTables(spark, source_dir).dosis_covid)
    first = facts.groupBy("persona", "dosis").agg(F.min("fecha").alias("fecha"))
    daily = first.groupBy("dosis", "fecha").agg(_count().alias("nuevas"))
    # One row per (dose number, day): the running sum is over days, a few
    # thousand rows per dose number whatever the table size.
    w = Window.partitionBy("dosis").orderBy("fecha").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("acumuladas", F.sum("nuevas").over(w))


DOSE_FACTS_SQL = f"""
select {PERSON_SQL} as persona, {D.dose_number('dosis_aplicada')} as dosis,
       {D.real_date('fecha_aplicacion')} as fecha, nombre_vacuna
from dosis_covid
where {PERSON_SQL} is not null and {D.dose_number('dosis_aplicada')} is not null
  and {D.real_date('fecha_aplicacion')} is not null
"""

CUMULATIVE_PERSONS_BY_DOSE_SQL = f"""
with f as (select persona, dosis, min(fecha) as fecha from ({DOSE_FACTS_SQL}) x group by 1, 2),
d as (select dosis, fecha, count(*) as nuevas from f group by 1, 2)
select dosis, fecha, nuevas,
       sum(nuevas) over (partition by dosis order by fecha rows between unbounded preceding and current row)
         as acumuladas
from d
"""


def incomplete_schemes(spark: SparkSession, source_dir: str, as_of: str = "2024-06-30",
                       days: int = 90) -> DataFrame:
    """People whose first dose is at least ``days`` old on ``as_of`` and who have no second dose."""
    ev = SourceTables(spark, source_dir).dosis_covid
    p, d = person_id(), real_date("fecha_aplicacion")
    n = dose_number("dosis_aplicada")
    per = ev.where(p.isNotNull()).groupBy(p.alias("num_iden")).agg(
        F.min(F.when(n == 1, d)).alias("primera_dosis"),
        F.max(F.when(n == 2, 1)).alias("__second"),
    )
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    return per.where(
        F.col("primera_dosis").isNotNull() & (F.col("primera_dosis") <= cutoff) & F.col("__second").isNull()
    ).select(
        "num_iden", "primera_dosis",
        F.datediff(F.lit(as_of).cast("date"), F.col("primera_dosis")).cast("long").alias("dias_desde"),
    )


INCOMPLETE_SCHEMES_SQL = f"""
with p as (
  select {PERSON_SQL} as num_iden,
         min(case when {D.dose_number('dosis_aplicada')} = 1 then {D.real_date('fecha_aplicacion')} end)
           as primera_dosis,
         max(case when {D.dose_number('dosis_aplicada')} = 2 then 1 end) as second
  from dosis_covid where {PERSON_SQL} is not null group by 1)
select num_iden, primera_dosis, date_diff('day', primera_dosis, DATE '2024-06-30') as dias_desde
from p where primera_dosis <= DATE '2024-06-30' - 90 and second is null
"""


def dose_interval_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from first to second dose per canonical vaccine of the first dose.

    One aggregation per person gives the earliest dose-1 and dose-2 dates and,
    as the minimum of (date, canonical name) over dose-1 rows, the vaccine of
    the earliest dose-1 rows (the smallest name on ties); no join back.
    """
    src = SourceTables(spark, source_dir)
    facts = map_vaccine(dose_facts(src.dosis_covid), src.homologacion, out="vacuna")
    one = F.col("dosis") == 1
    per = facts.groupBy("persona").agg(
        F.min(F.when(one, F.col("fecha"))).alias("d1"),
        F.min(F.when(F.col("dosis") == 2, F.col("fecha"))).alias("d2"),
        F.min(F.when(one, F.struct("fecha", "vacuna"))).alias("__first"),
    ).where(F.col("d1").isNotNull() & F.col("d2").isNotNull())
    per = per.select("d1", "d2", F.col("__first.vacuna").alias("vacuna")).withColumn(
        "dias", F.when(F.col("d2") >= F.col("d1"), F.datediff("d2", "d1").cast("long")))
    return per.groupBy("vacuna").agg(
        _count().alias("personas"),
        _count(F.col("d2") < F.col("d1")).alias("invertidos"),
        F.min("dias").alias("dias_min"),
        F.median("dias").alias("dias_mediana"),
        F.max("dias").alias("dias_max"),
    )


DOSE_INTERVAL_STATS_SQL = f"""
with f as ({DOSE_FACTS_SQL}),
p as (select persona, min(case when dosis = 1 then fecha end) as d1, min(case when dosis = 2 then fecha end) as d2
      from f group by 1 having d1 is not null and d2 is not null),
v as (select f.persona, min({D.vaccine_name('f.nombre_vacuna')}) as vacuna
      from f join p on f.persona = p.persona and f.dosis = 1 and f.fecha = p.d1 group by 1),
x as (select v.vacuna, p.d1, p.d2, case when p.d2 >= p.d1 then date_diff('day', p.d1, p.d2) end as dias
      from p join v on p.persona = v.persona)
select vacuna, count(*) as personas, count(*) filter (where d2 < d1) as invertidos,
       min(dias) as dias_min, median(dias) as dias_mediana, max(dias) as dias_max
from x group by vacuna
"""


def first_dose_cohort_completion(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Per month of first dose: people, those with a second dose within ``days``, and the rate."""
    facts = dose_facts(SourceTables(spark, source_dir).dosis_covid)
    d1 = facts.where(F.col("dosis") == 1).groupBy("persona").agg(F.min("fecha").alias("d1"))
    # Dose-2 rows shrink to distinct (person, day) before meeting d1, so a
    # person with very many rows brings at most one row per day to the join.
    second_days = facts.where(F.col("dosis") == 2).select("persona", "fecha").distinct()
    d2 = (
        second_days.join(d1, "persona")
        .where(F.col("fecha") >= F.col("d1"))
        .groupBy("persona").agg(F.min("fecha").alias("d2"))
    )
    per = d1.join(d2, "persona", "left")
    done = F.col("d2").isNotNull() & (F.datediff("d2", "d1") <= days)
    return (
        per.groupBy(F.trunc("d1", "month").alias("mes"))
        .agg(_count().alias("personas"), _count(done).alias("completas_90"))
        .withColumn("tasa", F.col("completas_90") / F.col("personas"))
    )


FIRST_DOSE_COHORT_COMPLETION_SQL = f"""
with f as ({DOSE_FACTS_SQL}),
a as (select persona, min(fecha) as d1 from f where dosis = 1 group by 1),
b as (select f.persona, min(f.fecha) as d2 from f join a on f.persona = a.persona
      where f.dosis = 2 and f.fecha >= a.d1 group by 1)
select cast(date_trunc('month', a.d1) as date) as mes, count(*) as personas,
       count(*) filter (where b.d2 is not null and date_diff('day', a.d1, b.d2) <= 90) as completas_90,
       count(*) filter (where b.d2 is not null and date_diff('day', a.d1, b.d2) <= 90) / count(*) as tasa
from a left join b on a.persona = b.persona group by 1
"""


def dose_sequence_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with pairs of doses whose numbers contradict their dates.

    Rows are first reduced to counts per (person, dose number, date); for each
    such cell, the inverted pairs it starts are its count times the number of
    the person's higher-numbered doses on strictly earlier dates, read from
    running counts over dates. No pairs are materialised, and a person's work
    is bounded by dose numbers x distinct dates.
    """
    ev = SourceTables(spark, source_dir).dosis_covid.distinct()
    facts = dose_facts(ev)
    cells = facts.groupBy("persona", "dosis", "fecha").agg(_count().alias("c"))
    day = F.datediff("fecha", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("persona").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    earlier = {k: F.sum(F.when(F.col("dosis") == k, F.col("c")).otherwise(0)).over(w) for k in (2, 3, 4)}
    higher_before = (
        F.when(F.col("dosis") == 1, F.coalesce(earlier[2], F.lit(0)) + F.coalesce(earlier[3], F.lit(0))
               + F.coalesce(earlier[4], F.lit(0)))
        .when(F.col("dosis") == 2, F.coalesce(earlier[3], F.lit(0)) + F.coalesce(earlier[4], F.lit(0)))
        .when(F.col("dosis") == 3, F.coalesce(earlier[4], F.lit(0)))
        .otherwise(F.lit(0))
    )
    pairs = cells.withColumn("inv", F.col("c") * higher_before)
    return (
        pairs.groupBy(F.col("persona").alias("num_iden"))
        .agg(F.sum("inv").cast("long").alias("pares_invertidos"),
             F.min("fecha").alias("primera_fecha"), F.max("fecha").alias("ultima_fecha"))
        .where(F.col("pares_invertidos") > 0)
    )


DOSE_SEQUENCE_ANOMALIES_SQL = f"""
with f as (select {PERSON_SQL} as persona, {D.dose_number('dosis_aplicada')} as dosis,
                  {D.real_date('fecha_aplicacion')} as fecha
           from (select distinct * from dosis_covid) e
           where {PERSON_SQL} is not null and {D.dose_number('dosis_aplicada')} is not null
             and {D.real_date('fecha_aplicacion')} is not null),
pr as (select a.persona, count(*) as n from f a join f b
       on a.persona = b.persona and a.dosis < b.dosis and a.fecha > b.fecha group by 1)
select pr.persona as num_iden, pr.n as pares_invertidos, min(f.fecha) as primera_fecha,
       max(f.fecha) as ultima_fecha
from pr join f on pr.persona = f.persona group by pr.persona, pr.n
"""


def late_arrivals_report(spark: SparkSession, source_dir: str, threshold_days: int = 30) -> DataFrame:
    """Doses dated more than ``threshold_days`` before the latest date among rows with smaller ids."""
    raw = SourceTables(spark, source_dir).dosis_covid
    d = real_date("fecha_aplicacion")
    rows = raw.distinct().where(d.isNotNull()).select("id_vac_depu", d.alias("fecha_aplicacion"),
                                                     id_as_number().alias("__idn"))
    # Cut points come from the raw id column: one cheap pass, no de-duplication.
    ids = raw.select(id_as_number().alias("__idn"))
    with_prev = prefix_max_before(rows, order_col="__idn", value_col="fecha_aplicacion", out="fecha_max_previa",
                                  bounds_from=ids)
    gap = F.datediff("fecha_max_previa", "fecha_aplicacion").cast("long")
    return with_prev.where(gap > threshold_days).select(
        "id_vac_depu", "fecha_aplicacion", "fecha_max_previa", gap.alias("dias_retraso"))


LATE_ARRIVALS_REPORT_SQL = f"""
with r as (select id_vac_depu, cast(id_vac_depu as decimal(38,0)) as idn,
                  {D.real_date('fecha_aplicacion')} as fa
           from (select distinct * from dosis_covid) e where {D.real_date('fecha_aplicacion')} is not null),
m as (select id_vac_depu, fa,
             max(fa) over (order by idn range between unbounded preceding and 1 preceding) as prev
      from r)
select id_vac_depu, fa as fecha_aplicacion, prev as fecha_max_previa, date_diff('day', fa, prev) as dias_retraso
from m where date_diff('day', fa, prev) > 30
"""


# -- duplicates --------------------------------------------------------------------

LANDING_KEY = ["fecha", "unicodigo", "num_iden", "dosis_aplicada"]


def exact_duplicate_doses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows equal in every field that occur more than once, with their count."""
    ev = SourceTables(spark, source_dir).dosis_covid
    return ev.groupBy(*ev.columns).agg(_count().alias("n")).where(F.col("n") > 1)


EXACT_DUPLICATE_DOSES_SQL = f"""
select {D.EVENT_COLUMNS}, count(*) as n from dosis_covid group by all having count(*) > 1
"""


def key_duplicate_doses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row with the number of rows sharing its (date, facility, ID, dose) key.

    Counts come from an aggregation joined back on the key, not from a window
    over the key, so a hot key is combined map-side and its join partition can
    be split by adaptive skew handling.
    """
    ev = SourceTables(spark, source_dir).dosis_covid
    keyed = ev.select("id_vac_depu", calendar_date("fecha_aplicacion").alias("fecha"),
                      "unicodigo", "num_iden", "dosis_aplicada")
    counts = keyed.groupBy(*LANDING_KEY).agg(_count().alias("n_clave"))
    cond = None
    for k in LANDING_KEY:
        c = keyed[k].eqNullSafe(counts[k])
        cond = c if cond is None else cond & c
    joined = keyed.join(counts, cond, "left").select(keyed["*"], counts["n_clave"])
    return joined.withColumn("es_duplicado", F.col("n_clave") > 1)


KEY_DUPLICATE_DOSES_SQL = """
select id_vac_depu, cast(fecha_aplicacion as date) as fecha, unicodigo, num_iden, dosis_aplicada,
       count(*) over (partition by cast(fecha_aplicacion as date), unicodigo, num_iden, dosis_aplicada)
         as n_clave,
       count(*) over (partition by cast(fecha_aplicacion as date), unicodigo, num_iden, dosis_aplicada) > 1
         as es_duplicado
from dosis_covid
"""


def drop_duplicate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (date, facility, ID, dose) key: the one with the smallest numeric row id."""
    ev = SourceTables(spark, source_dir).dosis_covid
    return keep_first_by_key(ev, {"__fecha": calendar_date("fecha_aplicacion"), "unicodigo": F.col("unicodigo"),
                                  "num_iden": F.col("num_iden"), "dosis_aplicada": F.col("dosis_aplicada")},
                             id_as_number())


DROP_DUPLICATE_EVENTS_SQL = f"""
select {D.EVENT_COLUMNS} from (
  select *, row_number() over (partition by cast(fecha_aplicacion as date), unicodigo, num_iden, dosis_aplicada
                               order by cast(id_vac_depu as decimal(38,0)), {D.tiebreak(D.EVENT_COLUMNS)}) as rn
  from dosis_covid) where rn = 1
"""


# -- facilities and provinces -----------------------------------------------------------

def pad_code(column: str):
    """A facility code with the leading zeros that six digits need; longer codes stay whole."""
    return F.lpad(column, F.greatest(F.length(column), F.lit(6)), "0")


def unknown_facility_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dose facility codes missing from the catalogue, and whether lost leading zeros explain them."""
    src = SourceTables(spark, source_dir)
    codes = src.establecimiento.select(F.col("uni_codigo").alias("__code")).distinct()
    used = src.dosis_covid.where(F.col("unicodigo").isNotNull()).groupBy("unicodigo").agg(_count().alias("dosis"))
    unknown = used.join(codes, used["unicodigo"] == codes["__code"], "left_anti")
    padded = unknown.join(codes, pad_code("unicodigo") == codes["__code"], "left")
    return padded.select("unicodigo", "dosis", F.col("__code").isNotNull().alias("sin_ceros"))


UNKNOWN_FACILITY_CODES_SQL = """
select unicodigo, count(*) as dosis,
       lpad(unicodigo, greatest(length(unicodigo), 6)::int, '0') in (select uni_codigo from establecimiento) as sin_ceros
from dosis_covid
where unicodigo is not null and unicodigo not in (select uni_codigo from establecimiento)
group by unicodigo
"""


def _province_sql() -> str:
    return """
(select uni_codigo, case when count(distinct prv_codigo) = 1 and count(prv_codigo) = count(*)
                         then min(prv_codigo) end as prv
 from establecimiento group by uni_codigo)
"""


def doses_by_province_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doses and distinct people per facility province and month."""
    src = SourceTables(spark, source_dir)
    d = real_date("fecha_aplicacion")
    ev = with_province(src.dosis_covid.where(d.isNotNull()), src.establecimiento)
    return ev.groupBy("prv_codigo", F.trunc(d, "month").alias("mes")).agg(
        _count().alias("dosis"), F.count_distinct(person_id()).alias("personas"))


DOSES_BY_PROVINCE_MONTH_SQL = f"""
select p.prv as prv_codigo, cast(date_trunc('month', {D.real_date('e.fecha_aplicacion')}) as date) as mes,
       count(*) as dosis, count(distinct nullif({D.norm('e.num_iden')}, '')) as personas
from dosis_covid e left join {_province_sql()} p on e.unicodigo = p.uni_codigo
where {D.real_date('e.fecha_aplicacion')} is not null
group by 1, 2
"""


def rolling_7day_doses_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily doses per province and the seven-day total ending on each day.

    The rolling sum runs over one row per (province, day), so each province
    holds at most one row per calendar day.
    """
    src = SourceTables(spark, source_dir)
    d = real_date("fecha_aplicacion")
    ev = with_province(src.dosis_covid.where(d.isNotNull()), src.establecimiento)
    daily = ev.groupBy("prv_codigo", d.alias("fecha")).agg(_count().alias("dosis_dia"))
    day = F.datediff("fecha", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("prv_codigo").orderBy(day).rangeBetween(-6, 0)
    return daily.withColumn("dosis_7d", F.sum("dosis_dia").over(w))


ROLLING_7DAY_DOSES_BY_PROVINCE_SQL = f"""
with d as (
  select p.prv as prv_codigo, {D.real_date('e.fecha_aplicacion')} as fecha, count(*) as dosis_dia
  from dosis_covid e left join {_province_sql()} p on e.unicodigo = p.uni_codigo
  where {D.real_date('e.fecha_aplicacion')} is not null group by 1, 2)
select prv_codigo, fecha, dosis_dia,
       sum(dosis_dia) over (partition by prv_codigo order by fecha
                            range between interval 6 days preceding and current row) as dosis_7d
from d
"""


def approx_distinct_persons_by_province(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact doses and approximate (HyperLogLog++) distinct people per facility province."""
    src = SourceTables(spark, source_dir)
    ev = with_province(src.dosis_covid, src.establecimiento)
    return ev.groupBy("prv_codigo").agg(
        _count().alias("dosis"), F.approx_count_distinct(person_id(), rsd).alias("personas"))


def heavy_hitter_facilities_approx(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` facility codes by doses.

    Counts are combined map-side into one row per code before the top-k, so
    the result is exact, which satisfies any approximation bound; only the
    k-row ranking is done in one task.
    """
    ev = SourceTables(spark, source_dir).dosis_covid
    counts = ev.where(F.col("unicodigo").isNotNull()).groupBy("unicodigo").agg(_count().alias("dosis_estimadas"))
    top = counts.orderBy(F.col("dosis_estimadas").desc(), F.col("unicodigo")).limit(k)
    w = Window.orderBy(F.col("dosis_estimadas").desc(), F.col("unicodigo"))
    return top.select(F.row_number().over(w).cast("int").alias("rango"), "unicodigo", "dosis_estimadas")


def facility_coordinate_checks(spark: SparkSession, source_dir: str, lat=(-5.1, 1.6),
                               lon=(-92.1, -75.1)) -> DataFrame:
    """Distinct catalogue rows whose coordinates are missing, zero or outside the bounding box."""
    fac = SourceTables(spark, source_dir).establecimiento.distinct()
    la, lo = F.col("latgps"), F.col("longps")
    problem = (
        F.when(la.isNull() | lo.isNull(), "SIN_COORDENADAS")
        .when((la == 0) & (lo == 0), "CERO")
        .when((la < lat[0]) | (la > lat[1]) | (lo < lon[0]) | (lo > lon[1]), "FUERA_DE_RANGO")
    )
    return fac.select("uni_codigo", "latgps", "longps", problem.alias("problema")).where(
        F.col("problema").isNotNull())


FACILITY_COORDINATE_CHECKS_SQL = """
select uni_codigo, latgps, longps, problema from (
  select uni_codigo, latgps, longps,
         case when latgps is null or longps is null then 'SIN_COORDENADAS'
              when latgps = 0 and longps = 0 then 'CERO'
              when latgps < -5.1 or latgps > 1.6 or longps < -92.1 or longps > -75.1 then 'FUERA_DE_RANGO'
         end as problema
  from (select distinct * from establecimiento))
where problema is not null
"""


# -- lookups and the registry ---------------------------------------------------------------

UNMAPPED_COLUMNS = {"etnia": "etnia", "nacionalidad": "nacionalidad", "vacuna": "nombre_vacuna"}


def unmapped_lookup_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised values that their homologation catalogue does not map, with row counts."""
    src = SourceTables(spark, source_dir)
    # One scan: each dose row becomes one (catalogue, value) cell per looked-up column.
    cells = F.array(*[F.struct(F.lit(cat).alias("catalogo"), norm(col).alias("valor"))
                      for cat, col in UNMAPPED_COLUMNS.items()])
    stacked = src.dosis_covid.select(F.explode(cells).alias("__c")).select("__c.*")
    counts = stacked.where(F.col("valor").isNotNull()).groupBy("catalogo", "valor").agg(_count().alias("filas"))
    keys = None
    for catalogo in UNMAPPED_COLUMNS:
        k = homologation(src.homologacion, catalogo).select(F.lit(catalogo).alias("catalogo"),
                                                            F.col("valor_original").alias("valor"))
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.distinct()
    return counts.join(keys, ["catalogo", "valor"], "left_anti")


UNMAPPED_LOOKUP_VALUES_SQL = f"""
with v as (
  select 'etnia' as catalogo, {D.norm('etnia')} as valor from dosis_covid
  union all select 'nacionalidad', {D.norm('nacionalidad')} from dosis_covid
  union all select 'vacuna', {D.norm('nombre_vacuna')} from dosis_covid)
select catalogo, valor, count(*) as filas from v
where valor is not null and not exists (
  select 1 from homologacion h where h.catalogo = v.catalogo and {D.strip('h.valor_original')} = v.valor)
group by 1, 2
"""


def _national_ids(ev: DataFrame) -> DataFrame:
    t, i = norm("tipo_iden"), norm("num_iden")
    return ev.where(is_national(t)).select(pad_if_national(i, t).alias("num_iden")).where(
        F.col("num_iden").isNotNull() & (F.col("num_iden") != ""))


def persons_missing_in_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """National IDs of dosed people with no registry row, with dose counts and check-digit validity."""
    src = SourceTables(spark, source_dir)
    ids = _national_ids(src.dosis_covid).groupBy("num_iden").agg(_count().alias("dosis"))
    reg = src.mpi_persona.select(F.col("identifier_value").alias("num_iden")).distinct()
    missing = ids.join(reg, "num_iden", "left_anti")
    return missing.withColumn("valida", F.coalesce(luhn_valid10("num_iden"), F.lit(False)))


PERSONS_MISSING_IN_REGISTRY_SQL = f"""
with i as (select {D.pad_national(D.norm('num_iden'), D.norm('tipo_iden'))} as num_iden
           from dosis_covid where {D.norm('tipo_iden')} = 'CÉDULA DE IDENTIDAD')
select num_iden, count(*) as dosis, {D.luhn10('num_iden')} as valida from i
where num_iden is not null and num_iden <> ''
  and num_iden not in (select identifier_value from mpi_persona)
group by num_iden
"""

def registry_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth dates and sexes recorded with doses that disagree with the registry's official row."""
    src = SourceTables(spark, source_dir)
    official = src.mpi_persona.where(F.col("name_use") == "official")
    single = official.groupBy("identifier_value").agg(
        _count().alias("__n"),
        F.first(calendar_date("birthdate")).alias("fecha_nacimiento_registro"),
        F.first(registry_sex()).alias("sexo_registro"),
    ).where(F.col("__n") == 1).drop("__n")
    ev = src.dosis_covid
    t = norm("tipo_iden")
    keyed = ev.select(
        pad_if_national(norm("num_iden"), t).alias("identifier_value"),
        calendar_date("fecha_nacimiento").alias("fecha_nacimiento_evento"),
        norm("sexo").alias("sexo_evento"),
    )
    # Dose rows are counted per (ID, birth date, sex) before the join, so an ID
    # on very many doses reaches the join as a handful of rows.
    counted = keyed.groupBy("identifier_value", "fecha_nacimiento_evento", "sexo_evento").agg(
        _count().alias("dosis"))
    m = counted.join(single, "identifier_value")
    # Both sides must be present for a difference to count.
    differs = (
        F.coalesce(F.col("fecha_nacimiento_evento") != F.col("fecha_nacimiento_registro"), F.lit(False))
        | F.coalesce(F.col("sexo_evento") != F.col("sexo_registro"), F.lit(False))
    )
    return m.where(differs).select(
        "identifier_value", "fecha_nacimiento_evento", "sexo_evento", "fecha_nacimiento_registro",
        "sexo_registro", "dosis")


REGISTRY_MISMATCHES_SQL = f"""
with r as (
  select identifier_value, min(cast(birthdate as date)) as fr,
         min(case gender when 'male' then 'HOMBRE' when 'female' then 'MUJER' when 'other' then 'INTERSEXUAL' end) as sr
  from mpi_persona where name_use = 'official' group by 1 having count(*) = 1),
e as (select {D.pad_national(D.norm('num_iden'), D.norm('tipo_iden'))} as id,
             cast(fecha_nacimiento as date) as fe, {D.norm('sexo')} as se from dosis_covid)
select r.identifier_value, e.fe as fecha_nacimiento_evento, e.se as sexo_evento,
       r.fr as fecha_nacimiento_registro, r.sr as sexo_registro, count(*) as dosis
from e join r on e.id = r.identifier_value
where coalesce(e.fe <> r.fr, false) or coalesce(e.se <> r.sr, false)
group by 1, 2, 3, 4, 5
"""


def cross_source_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct people only in COVID doses, only in routine person records, or in both."""
    src = SourceTables(spark, source_dir)

    def ids(df, col):
        i = pad_if_digits(norm(col))
        return df.select(i.alias("id")).where(F.col("id").isNotNull() & (F.col("id") != "")).distinct()

    covid = ids(src.dosis_covid, "num_iden").withColumn("c", F.lit(1))
    routine = ids(src.persona, "numeroidentificacion").withColumn("r", F.lit(1))
    both = covid.join(routine, "id", "full")
    return both.agg(
        _count(F.col("r").isNull()).alias("solo_covid"),
        _count(F.col("c").isNull()).alias("solo_rutina"),
        _count(F.col("c").isNotNull() & F.col("r").isNotNull()).alias("ambos"),
    )


CROSS_SOURCE_PERSONS_SQL = f"""
with c as (select distinct {D.pad_digits(D.norm('num_iden'))} as id from dosis_covid
           where nullif({D.norm('num_iden')}, '') is not null),
r as (select distinct {D.pad_digits(D.norm('numeroidentificacion'))} as id from persona
      where nullif({D.norm('numeroidentificacion')}, '') is not null)
select count(*) filter (where r.id is null) as solo_covid, count(*) filter (where c.id is null) as solo_rutina,
       count(*) filter (where c.id is not null and r.id is not null) as ambos
from c full join r on c.id = r.id
"""


# -- record linkage -----------------------------------------------------------------------

def person_links(events: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (normalised IDs of both sources) and (node, signature) pairs.

    A signature is (surnames, given names, birth date), names normalised; a
    signature with a missing or empty part, or the sentinel birth date, links
    nothing.
    """
    def side(df, id_col, family, given, birth):
        return df.select(
            person_id(id_col).alias("node"),
            norm(family).alias("__f"), norm(given).alias("__g"), calendar_date(birth).alias("__b"),
        ).where(F.col("node").isNotNull())

    rows = side(events, "num_iden", "apellidos", "nombres", "fecha_nacimiento").unionByName(
        side(registry, "identifier_value", "name_family", "name_given", "birthdate"))
    nodes = rows.select("node").distinct()
    linkable = (
        F.col("__f").isNotNull() & (F.col("__f") != "") & F.col("__g").isNotNull() & (F.col("__g") != "")
        & F.col("__b").isNotNull() & (F.col("__b") != F.lit(SENTINEL_DATE))
    )
    pairs = rows.where(linkable).select("node", F.struct("__f", "__g", "__b").alias("sig"))
    return nodes, pairs


def link_person_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of person IDs whose records share full name and birth date, across doses and the registry."""
    src = SourceTables(spark, source_dir)
    nodes, pairs = person_links(src.dosis_covid, src.mpi_persona)
    labels = connected_components(nodes, pairs)
    sizes = labels.groupBy("label").agg(_count().alias("tamano"))
    return labels.join(sizes, "label").select(F.col("node").alias("num_iden"), F.col("label").alias("grupo"),
                                              "tamano")


def _link_side_sql(table, id_col, family, given, birth):
    return (f"select nullif({D.norm(id_col)}, '') as node, {D.norm(family)} as f, {D.norm(given)} as g, "
            f"cast({birth} as date) as b from {table}")


LINK_PERSON_RECORDS_SQL = f"""
with recursive r as (
  {_link_side_sql('dosis_covid', 'num_iden', 'apellidos', 'nombres', 'fecha_nacimiento')}
  union all
  {_link_side_sql('mpi_persona', 'identifier_value', 'name_family', 'name_given', 'birthdate')}),
nodes as (select distinct node from r where node is not null),
p as (select distinct node, f, g, b from r where node is not null and f <> '' and g <> '' and b is not null
      and b <> {D.SENTINEL}),
e as (select distinct a.node as src, c.node as dst from p a join p c on a.f = c.f and a.g = c.g and a.b = c.b),
cc(node, lbl) as (select node, node from nodes union select e.dst, cc.lbl from cc join e on cc.node = e.src),
g as (select node, min(lbl) as grupo from cc group by node)
select node as num_iden, grupo, count(*) over (partition by grupo) as tamano from g
"""
