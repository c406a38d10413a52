"""Centrality measures for papers: closeness, betweenness and PageRank."""

from functools import partial

from pyspark.sql import DataFrame

from chronocite.kernels.walks import scores, make_random_walk_program
from chronocite.operators.components import Components
from chronocite.operators.distances import DistanceSearch
from chronocite.operators.snapshots import DatedGraph
from chronocite.plans.adjacency import Adjacency
from chronocite.plans.joins import lookup, summarize
from chronocite.plans.lineage import Saved, read_saved_tables, save, save_and_clean_up
from chronocite.plans.relay import MessagePassingGraph, should_use_message_passing
from chronocite.plans.rows import aggregate


def closeness(components: Components) -> DataFrame:
    """Compute the closeness centrality of each non-isolated paper.

    Returns ``(*by, paper_id, reached, eccentricity, distance_sum, closeness)``.
    """
    return aggregate(
        DistanceSearch(components).profiles(),
        [*components.by, "paper_id"],
        reached="sum(pairs)",
        eccentricity="max(hops)",
        distance_sum="sum(pairs * hops)",
        closeness="sum(pairs) / sum(pairs * hops)",
    )


def betweenness(components: Components) -> DataFrame:
    """Return ``(*by, paper_id, betweenness)``, counting each unordered pair of papers once."""
    dependencies = DistanceSearch(components).dependencies()
    return dependencies.selectExpr(
        *components.by, "paper_id", "dependency / 2 AS betweenness"
    )


def pagerank(
    graph: DatedGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(paper_id, score)`` after exactly ``iterations`` PageRank steps over the references.

    In each iteration, every paper receives the same teleport term and distributes its previous
    score. The final score is therefore a weighted sum of random walk masses: the mass remaining
    after 0, 1, 2, ... steps, starting from one unit per paper. Advancing the walks requires neither
    the paper table nor a global sum, and each step touches fewer papers as citation chains end.
    """
    references = save(
        graph.references().selectExpr("src AS paper_id", "dst AS neighbor")
    )
    if should_use_message_passing(references):
        compute_scores = partial(
            _pagerank_with_message_passing,
            graph.papers,
            references,
            iterations,
            damping,
        )
        return save_and_clean_up(references.table.sparkSession, compute_scores).table
    transition_weights = summarize(
        references, ["paper_id"], share=f"{damping}D / count(1)"
    )
    initial_mass = graph.papers.table.selectExpr("paper_id", "1D AS mass", "0 AS steps")
    walks = [save(initial_mass, mass="sum(mass)")]
    with Adjacency(
        lookup(references.table, transition_weights, ["paper_id"])
    ) as adjacency:
        while len(walks) <= iterations and walks[-1].rows:
            next_mass = aggregate(
                adjacency.send(walks[-1].table),
                ["neighbor"],
                mass="sum(mass * share)",
                steps=str(len(walks)),
            )
            walks.append(
                save(
                    next_mass.withColumnRenamed("neighbor", "paper_id"),
                    mass="sum(mass)",
                )
            )
    teleport_terms = _compute_teleport_terms(
        [walk.metrics["mass"] or 0.0 for walk in walks], iterations
    )
    weights_sql = ", ".join(f"{term!r}D" for term in reversed(teleport_terms))
    score_expr = f"sum(mass * array({weights_sql})[steps])"
    return aggregate(read_saved_tables(walks), ["paper_id"], score=score_expr)


def _pagerank_with_message_passing(
    papers: Saved, references: Saved, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank on a large graph, exchanging walk mass as arrays without paper ids."""
    message_graph = MessagePassingGraph(references.table, references.rows)
    walks = message_graph.run(make_random_walk_program(damping), iterations)
    weights = _compute_teleport_terms([papers.rows, *walks.totals[1:]], iterations)[
        ::-1
    ]
    linked_scores = message_graph.report(
        walks, partial(scores, weights), "score double"
    )
    all_papers = papers.table.join(linked_scores, "paper_id", "left")
    return all_papers.selectExpr(
        "paper_id", f"coalesce(score, {weights[0]!r}D) AS score"
    )


def _compute_teleport_terms(walk_masses: list[float], iterations: int) -> list[float]:
    """Return the per-paper teleport term of each iteration, chosen so that scores sum to 1."""
    num_papers, *step_masses = walk_masses
    terms: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            term * mass
            for term, mass in zip(reversed(terms), step_masses, strict=False)
        )
        terms.append((1 - propagated) / max(num_papers, 1))
    return terms
