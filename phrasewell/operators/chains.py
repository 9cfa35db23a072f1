"""Boolean chains: any number of phrases joined by AND, OR and AND NOT, evaluated left to right."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import queries
from phrasewell.functions.queries import AND, AND_NOT, PHRASE_PATTERN
from phrasewell.functions.text import WHITE_SPACE
from phrasewell.operators import matching
from phrasewell.operators.index import TextIndex
from phrasewell.operators.searches import document_frequency, compute_query_weights
from phrasewell.scale.columns import with_computed

OR = "OR"

_SPACE_PATTERN = f"[{WHITE_SPACE}]"
_OPERATOR_PATTERN = (
    f"{_SPACE_PATTERN}*+(?:AND{_SPACE_PATTERN}++NOT|AND|OR){_SPACE_PATTERN}*+"
)
_CHAIN_PATTERN = rf"\A{_SPACE_PATTERN}*+{PHRASE_PATTERN}(?:{_OPERATOR_PATTERN}{PHRASE_PATTERN})++{_SPACE_PATTERN}*+\z"


def search_chains(index: TextIndex, texts: DataFrame) -> DataFrame:
    """Return ``(query_text, doc_id, n_phrases_matched)`` for each distinct, well-formed chain.

    A matching document must contain the first phrase or an OR phrase, and every AND phrase after
    it. Each such conjunction is anchored like a regular search to generate candidates.
    """
    well_formed = (
        texts.select("query_text")
        .filter(F.col("query_text").rlike(_CHAIN_PATTERN))
        .distinct()
    )
    chains = _with_steps(well_formed).filter(
        ~F.array_contains(F.col("steps.phrase"), "")
    )
    tokens = F.split(F.array_join(F.col("steps.phrase"), " "), " ").alias("tokens")
    weighted_queries = compute_query_weights(
        chains.select("query_text", tokens), "query_text", index.vocabulary
    )

    later_steps = F.slice("steps", F.col("step_no") + 2, F.size("steps"))
    later_and_phrases = F.filter(later_steps, lambda step: step["operator"] == AND)[
        "phrase"
    ]
    conjunctions = (
        _with_steps(weighted_queries)
        .select("*", F.posexplode("steps").alias("step_no", "step"))
        .filter(F.col("step.operator") == OR)
        .withColumn(
            "required", F.array_prepend(later_and_phrases, F.col("step.phrase"))
        )
    )
    anchored = matching.with_anchor(conjunctions, "required", document_frequency)
    probes = anchored.select(
        "query_text", "steps", "rarest_word", "commonness", "anchor"
    )
    candidates = index.candidates(matching.snapshot_with_anchors(probes.distinct()))

    outcomes = F.transform(
        "steps", lambda step: step.withField("matched", matching.holds(step["phrase"]))
    )
    n_matched = F.size(F.array_remove(F.col("outcomes.matched"), False))
    return (
        with_computed(candidates, outcomes=outcomes)
        .filter(F.aggregate("outcomes", F.lit(False), _apply_step))
        .select("query_text", "doc_id", n_matched.alias("n_phrases_matched"))
        .distinct()
    )


def _with_steps(chains: DataFrame) -> DataFrame:
    """Add a ``steps`` array of ``(operator, phrase)``. The first is an OR with the empty set."""

    def parse_step(connector: Column, phrase: Column) -> Column:
        operator = F.when(connector.contains("NOT"), AND_NOT).when(
            connector.contains(AND), AND
        )
        return F.struct(
            operator.otherwise(OR).alias("operator"),
            queries.normalized(phrase).alias("phrase"),
        )

    connectors = F.regexp_extract_all(
        "query_text", F.lit(f'([^"]*){PHRASE_PATTERN}'), 1
    )
    return with_computed(
        chains,
        steps=F.zip_with(connectors, queries.extract_phrases("query_text"), parse_step),
    )


def _apply_step(so_far: Column, step: Column) -> Column:
    return (
        F.when(step["operator"] == AND, so_far & step["matched"])
        .when(step["operator"] == AND_NOT, so_far & ~step["matched"])
        .otherwise(so_far | step["matched"])
    )
