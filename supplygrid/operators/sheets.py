"""Sheets: every product against every town, or every trend line against every day, without gaps.

Each function gives the sheet's cells as rows and, from those, its text: one line a row, with a column
for each town or day of that sheet.  Town and day lists are sheet-sized, so they travel as arrays and
the grid is made by exploding them; fact-sized tables never meet each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplygrid.operators.flags import below_benchmark, with_sentinel
from supplygrid.operators.kpi import Kpi
from supplygrid.operators.margins import basepack_margins, national_summary, town_margins

CELL = ["period", "field", "line", "place", "basepack", "town", "value"]


def _margin_cells(margins: DataFrame, kpi: Kpi, place: dict[str, Column]) -> DataFrame:
    """Fields share, cum_share and value of each member of an axis."""
    fields = [F.struct(F.lit(name).alias("field"), F.col(column).cast("double").alias("value"))
              for name, column in (("share", "share"), ("cum_share", "cum_share"), ("value", kpi.name))]
    return margins.select("*", F.inline(F.array(*fields))).withColumns(place).select(*CELL)


def matrix_cells(frames: DataFrame, kpi: Kpi) -> DataFrame:
    """All cells of the matrix sheets of ``frames``, one sheet for each period.

    Products are lines and towns are places, both from 1 on by falling share and then by name.  Cells
    without a value read the KPI's sentinel.  Place 0 has the products' margins, line 0 those of the
    towns, and line 0, place 0 the national value with (``value``) and without special channels
    (``value_excl``); undefined ones stay null.
    """
    products, towns = basepack_margins(frames, kpi), town_margins(frames, kpi)
    no_name, zero = F.lit(None).cast("string"), F.lit(0)
    places = towns.groupBy("period").agg(F.array_sort(F.collect_list(F.struct(F.col("position").alias("place"), "town"))).alias("towns"))
    grid = (products.select("period", "basepack", F.col("position").alias("line")).join(places, "period")
            .select("period", "basepack", "line", F.inline("towns")))
    known = frames.select("period", "basepack", "town", F.col(kpi.name).alias("value"))
    cells = grid.join(known, ["period", "basepack", "town"], "left").withColumns(
        {"field": F.lit("value"), "value": with_sentinel(F.col("value"), kpi.sentinel)})
    national = national_summary(frames, kpi).select("period", F.inline(F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(f"national_{kpi.name}{end}").cast("double").alias("value"))
        for field, end in (("value", ""), ("value_excl", "_excl"))])))
    return (cells.select(*CELL)
            .union(_margin_cells(products, kpi, {"line": F.col("position"), "place": zero, "town": no_name}))
            .union(_margin_cells(towns, kpi, {"line": zero, "place": F.col("position"), "basepack": no_name}))
            .union(national.withColumns({"line": zero, "place": zero, "basepack": no_name, "town": no_name}).select(*CELL)))


def _text(value: Column) -> Column:
    """A field of a comma-separated line, quoted where it has to be."""
    value = F.coalesce(value.cast("string"), F.lit(""))
    return F.when(value.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)


def _lines(columns: DataFrame, keys: list[str]) -> DataFrame:
    """(period, value): rows (``keys``, place, text) as lines in key order, fields by ``place``.

    Rows are sorted within tasks that each hold whole sheets, and sheets are bounded by their axes.
    """
    lines = columns.groupBy("period", *keys).agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("fields"))
    return (lines.select(F.coalesce("period", F.lit("")).alias("period"), *keys, F.array_join("fields.text", ",").alias("value"))
            .repartition("period").sortWithinPartitions("period", *keys).select("period", "value"))


def matrix_lines(cells: DataFrame) -> DataFrame:
    """Text of matrix sheets: names of towns, their margins, then a line for each product.

    The first four columns are the product, its share, cumulative share and value; towns follow in order.
    """
    head = {"name": 0, "share": 1, "cum_share": 2, "value": 3, "value_excl": 4}
    number = F.create_map(*[F.lit(x) for pair in head.items() for x in pair])[F.col("field")]
    at_top = F.col("line") == 0
    # Margins of products fill columns 1 to 3; on the first lines, only the national value is there.
    column = F.when((F.col("place") == 0), F.when(at_top, F.lit(3)).otherwise(number)).otherwise(F.col("place") + 3)
    body = cells.select("period", "line", F.when(at_top, number).otherwise(0).alias("part"), column.alias("place"),
                        _text(F.col("value")).alias("text"))
    names = cells.where(at_top & (F.col("place") > 0) & (F.col("field") == "share")).select(
        "period", F.lit(0).alias("line"), F.lit(0).alias("part"), F.col("place") + 3, _text(F.col("town")))
    labels = cells.where((F.col("place") == 0) & ~at_top & (F.col("field") == "share")).select(
        "period", "line", F.lit(0), F.lit(0), _text(F.col("basepack")))
    blanks = [(part, name, place, "") for name, part in head.items() for place in (1, 2, 3)
              if place < 3 or name in ("share", "cum_share")] + [(part, name, 0, name) for name, part in head.items()]
    fixed = F.array(*[F.struct(F.lit(part).alias("part"), F.lit(place).alias("place"), F.lit(text).alias("text"))
                      for part, name, place, text in blanks if name != "name"]
                    + [F.struct(F.lit(0).alias("part"), F.lit(place).alias("place"), F.lit(text).alias("text"))
                       for place, text in enumerate(("basepack", "share", "cum_share", "value"))])
    top = cells.select("period").distinct().select("period", F.lit(0), F.inline(fixed))
    return _lines(body.union(names).union(labels).union(top), ["line", "part"])


def trend_cells(trend: DataFrame, kpi: Kpi, benchmark: Column | None) -> DataFrame:
    """(town, basepack, day, place, value, below): each line of a trend on each of its days.

    Days are those with any row, numbered from 1.  Days without a value read the KPI's sentinel, and
    ``below`` marks weak values against ``benchmark``.  A line's days are a map of one month at most.
    """
    days = trend.agg(F.array_sort(F.collect_set("day"))).scalar()
    lines = trend.groupBy("town", "basepack").agg(F.map_from_entries(F.collect_list(
        F.struct("day", F.col(kpi.name).cast("double")))).alias("known"))
    value = with_sentinel(F.try_element_at("known", F.col("day")), kpi.sentinel)
    below = below_benchmark(F.col("value"), benchmark) if benchmark is not None else F.lit(False)
    return (lines.select("town", "basepack", "known", F.posexplode(days).alias("place", "day"))
            .withColumns({"value": value, "place": F.col("place") + 1}).withColumn("below", below)
            .select("town", "basepack", "day", "place", "value", "below"))


def trend_lines(cells: DataFrame, period: str) -> DataFrame:
    """Text of a trend sheet: town, basepack and a column for each day, below a line with their names."""
    named = cells.withColumns({"period": F.lit(period), "part": F.lit(1)})
    keys = ["part", "town", "basepack"]
    body = named.select("period", *keys, F.col("place") + 1, _text(F.col("value")).alias("text"))
    first = named.where("place = 1")
    labels = first.select("period", *keys, F.inline(F.array(*[
        F.struct(F.lit(i).alias("place"), _text(F.col(c)).alias("text")) for i, c in enumerate(("town", "basepack"))])))
    days = named.select("period", "place", "day").distinct().select("place", F.col("day").cast("string").alias("text"))
    head = days.select(F.col("place") + 1, "text").union(first.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("place"), F.lit(c).alias("text")) for i, c in enumerate(("town", "basepack"))]))).distinct())
    blank = F.lit(None).cast("string")
    top = head.toDF("place", "text").select(F.lit(period), F.lit(0), blank, blank, "place", "text")
    return _lines(body.toDF("period", *keys, "place", "text").union(labels).union(top), keys)
