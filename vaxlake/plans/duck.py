"""DuckDB SQL fragments used by the reference SQL of the jobs.

The reference SQL states what each job returns in plain SQL over the source
tables (registered as views under their names); the tests compare the Spark
result with it. These helpers spell the shared rules once.
"""

from __future__ import annotations

from vaxlake.functions.text import WHITE_SPACE

WS = WHITE_SPACE
SENTINEL = "DATE '1900-01-01'"


def strip(c: str) -> str:
    """SQL: ``c`` without leading and trailing Unicode white space."""
    return f"trim({c}, '{WS}')"


def norm(c: str) -> str:
    """SQL: ``c`` stripped of edge white space and upper-cased."""
    return f"upper({strip(c)})"


def luhn10(c: str) -> str:
    """Ten ASCII digits passing the Luhn check (weights 2,1,2,... from the left of ten)."""
    terms = []
    for i in range(1, 11):
        d = f"try_cast(substr({c}, {i}, 1) as integer)"
        if i % 2 == 1 and i < 10:
            terms.append(f"(2 * {d} - case when {d} >= 5 then 9 else 0 end)")
        else:
            terms.append(d)
    total = " + ".join(terms)
    return (f"(coalesce(regexp_full_match({c}, '[0-9]{{10}}'), false) and "
            f"(case when regexp_full_match({c}, '[0-9]{{10}}') then ({total}) % 10 = 0 else false end))")


def pad_national(id_expr: str, tipo_norm: str) -> str:
    """SQL: the ID zero-padded to ten characters when the type is the national card."""
    return (f"case when {tipo_norm} = 'CÉDULA DE IDENTIDAD' and length({id_expr}) < 10 "
            f"then lpad({id_expr}, 10, '0') else {id_expr} end")


def pad_digits(id_expr: str) -> str:
    """SQL: the ID zero-padded to ten characters when it is all digits."""
    return (f"case when regexp_full_match({id_expr}, '[0-9]+') and length({id_expr}) < 10 "
            f"then lpad({id_expr}, 10, '0') else {id_expr} end")


def months(b: str, a: str) -> str:
    """SQL: whole calendar months from ``b`` to ``a`` (a month counts once its day is reached)."""
    return (f"(12 * (year({a}) - year({b})) + month({a}) - month({b}) "
            f"- case when day({a}) < day({b}) then 1 else 0 end)")


def whole_years(b: str, a: str) -> str:
    """SQL: whole calendar years from ``b`` to ``a``, floored."""
    return f"cast(floor({months(b, a)} / 12.0) as integer)"


def age_columns(b: str, a: str) -> str:
    """SQL: the four age columns (total days, years, months, days) from ``b`` to ``a``."""
    borrow = f"case when day({a}) < day({b}) then 1 else 0 end"
    m = months(b, a)
    return (
        f"cast(date_diff('day', {b}, {a}) as bigint) as edad_total_dias, "
        f"cast(floor({m} / 12.0) as integer) as edad_anios, "
        f"cast((({m} % 12) + 12) % 12 as integer) as edad_meses, "
        f"cast(day({a}) - day({b}) + ({borrow}) * day(cast(date_trunc('month', {a}) as date) - 1) as integer) as edad_dias"
    )


def age_band(y: str) -> str:
    """SQL: the age-band label of whole years ``y``."""
    return (
        f"case when {y} is null then 'NO DEFINIDO' when {y} < 1 then 'MENOR DE 1 AÑO' "
        f"when {y} < 5 then 'DE 1 A 4 AÑOS' when {y} < 10 then 'DE 5 A 9 AÑOS' "
        f"when {y} < 15 then 'DE 10 A 14 AÑOS' when {y} < 20 then 'DE 15 A 19 AÑOS' "
        f"when {y} < 65 then 'DE 20 A 64 AÑOS' else 'DE 65 AÑOS Y MÁS' end"
    )


def dose_number(c: str) -> str:
    """SQL: dose number 1-4 of a dose label, else NULL."""
    n = norm(c)
    return (f"case {n} when '1' then 1 when '2' then 2 when '3' then 3 when '4' then 4 "
            f"when 'PRIMERA' then 1 when 'SEGUNDA' then 2 when 'TERCERA' then 3 when 'CUARTA' then 4 end")


def real_date(c: str) -> str:
    """SQL: the calendar date of ``c``, NULL for the sentinel."""
    return f"case when cast({c} as date) <> {SENTINEL} then cast({c} as date) end"


def lookup(catalogo: str) -> str:
    """SQL: the trimmed, de-duplicated (k, v) pairs of one homologation catalogue."""
    return (f"(select distinct {strip('valor_original')} as k, {strip('valor_homologado')} as v "
            f"from homologacion where catalogo = '{catalogo}')")


def vaccine_name(c: str) -> str:
    """Canonical vaccine name of raw column ``c`` (needs ``vlk`` = lookup('vacuna') joined as in map_vaccine)."""
    v = f"coalesce({norm(c)}, '')"
    return (f"coalesce((select l.v from {lookup('vacuna')} l where l.k = {v}), "
            f"case when {v} = '' then 'DESCONOCE' else {v} end)")


def tiebreak(columns) -> str:
    """ORDER BY items that break ties by whole rows, column by column, NULL first."""
    cols = [c.strip() for c in columns.split(",")] if isinstance(columns, str) else list(columns)
    return ", ".join(f"{c} nulls first" for c in cols)


CLEANED_COLUMNS = (
    "id_vac_depu, fecha_aplicacion, punto_vacunacion, unicodigo, tipo_iden, num_iden, apellidos, nombres, "
    "nombres_completos, sexo, fecha_nacimiento, nacionalidad, pobla_vacuna, grupo_riesgo, nombre_vacuna, "
    "lote_vacuna, dosis_aplicada, profesional_aplica, iden_profesional_aplica, fase_vacuna, fase_vacuna_depurada, "
    "grupo_riesgo_depurada, sistema, registro_civil, id_vac_cons, fecha_aplicacion_final, cedula_es_valida, "
    "edad_total_dias, edad_anios, edad_meses, edad_dias, grupo_etario, etnia"
)

FACILITY_COLUMNS = (
    "uni_codigo, uni_nombre, prv_codigo, prv_descripcion, can_codigo, can_descripcion, par_codigo, "
    "par_descripcion, tipo_entidad, mail, tipo_establecemiento, longps, latgps, tipo_atencion, zonadefrontera"
)

EVENT_COLUMNS = (
    "id_vac_depu, fecha_aplicacion, punto_vacunacion, unicodigo, tipo_iden, num_iden, apellidos, "
    "nombres, nombres_completos, sexo, fecha_nacimiento, nacionalidad, etnia, pobla_vacuna, "
    "grupo_riesgo, nombre_vacuna, lote_vacuna, dosis_aplicada, profesional_aplica, "
    "iden_profesional_aplica, fase_vacuna, fase_vacuna_depurada, grupo_riesgo_depurada, sistema, "
    "registro_civil, id_vac_cons"
)


def cleaned_events_sql(source: str = "dosis_covid") -> str:
    """The cleaned dose rows as a SELECT over ``source``."""
    return f"""
with ev as (
  select * replace (cast(fecha_aplicacion as date) as fecha_aplicacion,
                    cast(fecha_nacimiento as date) as fecha_nacimiento)
  from {source}
), modes as (
  select unicodigo, nombre_vacuna, fecha_aplicacion as moda from (
    select unicodigo, nombre_vacuna, fecha_aplicacion,
           row_number() over (partition by unicodigo, nombre_vacuna
                              order by count(*) desc, fecha_aplicacion) as rn
    from ev where fecha_aplicacion is not null and fecha_aplicacion <> {SENTINEL}
    group by unicodigo, nombre_vacuna, fecha_aplicacion) where rn = 1
), imputed as (
  select ev.*, case when ev.fecha_aplicacion = {SENTINEL} then m.moda else ev.fecha_aplicacion end
         as fecha_aplicacion_final
  from ev left join modes m on ev.unicodigo = m.unicodigo and ev.nombre_vacuna = m.nombre_vacuna
), normed as (
  select * replace ({norm('tipo_iden')} as tipo_iden, {norm('num_iden')} as num_iden,
                    {norm('apellidos')} as apellidos, {norm('nombres')} as nombres,
                    {norm('nombres_completos')} as nombres_completos, {norm('sexo')} as sexo,
                    {norm('etnia')} as etnia, {norm('nacionalidad')} as nacionalidad)
  from imputed
), ids as (
  select * replace ({pad_national('num_iden', 'tipo_iden')} as num_iden)
  from normed where num_iden is not null and num_iden <> ''
), aged as (
  select *, case when tipo_iden = 'CÉDULA DE IDENTIDAD' then {luhn10('num_iden')} end as cedula_es_valida,
         {age_columns('fecha_nacimiento', 'fecha_aplicacion')}
  from ids
)
select a.id_vac_depu, a.fecha_aplicacion, a.punto_vacunacion, a.unicodigo, a.tipo_iden, a.num_iden,
       a.apellidos, a.nombres, a.nombres_completos, a.sexo, a.fecha_nacimiento, a.nacionalidad,
       a.pobla_vacuna, a.grupo_riesgo, a.nombre_vacuna, a.lote_vacuna, a.dosis_aplicada,
       a.profesional_aplica, a.iden_profesional_aplica, a.fase_vacuna, a.fase_vacuna_depurada,
       a.grupo_riesgo_depurada, a.sistema, a.registro_civil, a.id_vac_cons, a.fecha_aplicacion_final,
       a.cedula_es_valida, a.edad_total_dias, a.edad_anios, a.edad_meses, a.edad_dias,
       {age_band('a.edad_anios')} as grupo_etario, l.v as etnia
from aged a join {lookup('etnia')} l on a.etnia = l.k
"""
