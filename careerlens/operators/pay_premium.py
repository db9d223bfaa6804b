"""What a job title pays beyond what its people and years explain.

``ln(salary) = a(person) + b(title) + g * year`` is fitted by least squares over
all jobs.  Taking out the person means leaves a system over titles alone: a
weighted graph in which two titles are linked as often as people held both.
The jobs are read once to build it, and conjugate gradients then solve it with
joins over the graph, which is as large as the vocabulary allows, not as the
store.  A person with many titles would link all pairs of them, so such a
person stays a node of the graph instead, with one link per title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careerlens.operators.careers import PERSON, number_people
from careerlens.operators.graph import connected_components
from careerlens.session import ensure_checkpoint_dir

#: People with more titles than this stay nodes of the graph.
MOST_PAIRED = 12
BASE_YEAR = 2000


def person_titles(profiles: DataFrame, least: int = 1_000, most: int = 10_000_000) -> DataFrame:
    """Per person and title: jobs ``n``, how far their years and log salaries lie from the
    person's means in total (``year``, ``pay``), and the person's squares and products of both."""
    jobs = number_people(profiles).select(*PERSON, F.inline("profile.jobHistory")).filter(
        F.col("title").isNotNull() & F.col("fromDate").isNotNull() & F.col("salary").between(least, most)).select(
        *PERSON, "title", (F.year("fromDate") - BASE_YEAR).cast("double").alias("x"), F.ln("salary").alias("y")).repartition(*PERSON)
    cells = jobs.groupBy(*PERSON, "title").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in ("x", "y")],
        F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("y")).alias("xy"))
    person = Window.partitionBy(*PERSON)
    total = {c: F.sum(c).over(person) for c in ("n", "x", "y")}
    sums = cells.select("*", *[t.alias(f"all_{c}") for c, t in total.items()], F.count("*").over(person).alias("n_titles"))
    share = F.col("n") / F.col("all_n")
    return sums.select(
        *PERSON, "title", "n", "all_n", "n_titles",
        (F.col("x") - share * F.col("all_x")).alias("year"), (F.col("y") - share * F.col("all_y")).alias("pay"),
        (F.col("xx") - share * F.col("all_x") * F.col("all_x") / F.col("all_n")).alias("year_year"),
        (F.col("xy") - share * F.col("all_x") * F.col("all_y") / F.col("all_n")).alias("year_pay"))


def title_links(held: DataFrame) -> DataFrame:
    """The graph as ``src``, ``dst`` and ``weight``, each link in both directions."""
    title = F.concat(F.lit("title "), "title")
    few = held.filter(F.col("n_titles").between(2, MOST_PAIRED)).groupBy(*PERSON, "all_n").agg(
        F.collect_list(F.struct(title.alias("node"), "n")).alias("held"))
    pairs = few.select("all_n", "held", F.explode("held").alias("a")).select("all_n", "a", F.explode("held").alias("b")).filter(
        "a.node < b.node").select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"),
                                   (F.col("a.n") * F.col("b.n") / F.col("all_n")).alias("weight"))
    person = F.concat(F.lit("person "), F.col("record").cast("string"), F.lit(" "), F.coalesce("id", F.lit("")))
    many = held.filter(F.col("n_titles") > MOST_PAIRED)
    stars = many.select(F.explode(F.array(
        F.struct(title.alias("src"), person.alias("dst")), F.struct(person.alias("src"), title.alias("dst")))).alias("link"),
        F.col("n").cast("double").alias("weight")).select("link.*", "weight")
    # Pairs are summed in one direction and turned round afterwards, when they are few.
    summed = pairs.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).select("weight", F.explode(F.array(
        F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("link"))
    return summed.select("link.*", "weight").union(stars)


def _dot(a: Column, b: Column) -> Column:
    return F.coalesce(F.sum(a * b), F.lit(0.0))


def solve_on_graph(links: DataFrame, loads: DataFrame, names: list[str], tolerance: float = 1e-8) -> DataFrame:
    """Node values whose weighted differences to their neighbours add up to the node's load.

    ``loads`` has ``node`` and a column per name, each solved for; loads must
    cancel out in every connected part.  Conjugate gradients scaled by node
    weight; steps end when what is left is below ``tolerance`` of the loads.
    """
    ensure_checkpoint_dir(links.sparkSession)
    col = F.col
    state = links.groupBy(col("src").alias("node")).agg(F.sum("weight").alias("scale")).join(loads, "node", "left").select(
        "node", "scale", *[c for v in names for c in (
            F.lit(0.0).alias(v), F.coalesce(v, F.lit(0.0)).alias(f"rest_{v}"),
            (F.coalesce(v, F.lit(0.0)) / col("scale")).alias(f"step_{v}"))]).checkpoint()

    def size(df: DataFrame) -> list[float]:
        return list(df.agg(*[_dot(col(f"rest_{v}"), col(f"rest_{v}") / col("scale")).alias(v) for v in names]).first())

    first = left = size(state)
    while any(now > tolerance ** 2 * start for now, start in zip(left, first)):
        around = links.join(state.select(col("node").alias("dst"), *[f"step_{v}" for v in names]), "dst").groupBy(
            col("src").alias("node")).agg(*[F.sum(col("weight") * col(f"step_{v}")).alias(f"near_{v}") for v in names])
        state = state.join(around, "node").select("*", *[
            (col("scale") * col(f"step_{v}") - col(f"near_{v}")).alias(f"pull_{v}") for v in names]).checkpoint()
        pulls = state.agg(*[_dot(col(f"step_{v}"), col(f"pull_{v}")).alias(v) for v in names]).first()
        by = [now / pull if pull > 0 and now > tolerance ** 2 * start else 0.0 for now, pull, start in zip(left, pulls, first)]
        state = state.select("node", "scale", *[c for v, k in zip(names, by) for c in (
            (col(v) + k * col(f"step_{v}")).alias(v), (col(f"rest_{v}") - k * col(f"pull_{v}")).alias(f"rest_{v}"), f"step_{v}")])
        before, left = left, size(state)
        if not any(by):
            break
        state = state.select("node", "scale", *[c for v, now, was in zip(names, left, before) for c in (
            v, f"rest_{v}", (col(f"rest_{v}") / col("scale") + (now / was if was else 0.0) * col(f"step_{v}")).alias(f"step_{v}"))])
    return state.select("node", *names)


def title_pay_premium(profiles: DataFrame) -> DataFrame:
    """``title``, ``group_title``, ``n_jobs`` and ``premium``: the factor by which a title
    pays more than the mean job of its group, for the same person in the same year.

    Titles belong to one group if people link them, directly or through others;
    only within a group can they be compared.  ``group_title`` is its least title.
    A title that nothing links has a premium of 1.
    """
    ensure_checkpoint_dir(profiles.sparkSession)
    held = person_titles(profiles).checkpoint()
    links = title_links(held).checkpoint()
    titles = held.groupBy("title").agg(F.sum("n").alias("n_jobs"), F.sum("year").alias("year"), F.sum("pay").alias("pay"))
    titles = titles.withColumn("node", F.concat(F.lit("title "), "title")).checkpoint()
    values = solve_on_graph(links, titles.select("node", "year", "pay"), ["year", "pay"]).select(
        "node", F.col("year").alias("b_year"), F.col("pay").alias("b_pay"))
    groups = connected_components(links.select("src", "dst"))
    fitted = titles.join(values, "node", "left").join(groups, "node", "left").select(
        "title", "n_jobs", "year", "pay", F.coalesce("b_year", F.lit(0.0)).alias("b_year"),
        F.coalesce("b_pay", F.lit(0.0)).alias("b_pay"), F.coalesce("component", "node").alias("component")).checkpoint()
    # The growth per year is what years explain once people and titles are taken out.
    whole = held.agg(F.sum("year_year").alias("year_year"), F.sum("year_pay").alias("year_pay")).first()
    by_title = fitted.agg(_dot(F.col("b_year"), F.col("year")).alias("year_year"),
                          _dot(F.col("b_year"), F.col("pay")).alias("year_pay")).first()
    spread = (whole.year_year or 0.0) - by_title.year_year
    growth = (whole.year_pay - by_title.year_pay) / spread if spread > 1e-9 * (whole.year_year or 0.0) + 1e-9 else 0.0
    effect = fitted.withColumn("b", F.col("b_pay") - growth * F.col("b_year"))
    means = effect.groupBy("component").agg(
        F.min("title").alias("group_title"), (F.sum(F.col("b") * F.col("n_jobs")) / F.sum("n_jobs")).alias("mean"))
    return effect.join(means, "component").select("title", "group_title", "n_jobs", F.exp(F.col("b") - F.col("mean")).alias("premium"))
