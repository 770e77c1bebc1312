"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page)  ∝  P(text | language) · P(declared | language) · P(language | host)

The text likelihood comes from a language model. Each page's normalised likelihoods also act as a
soft vote, used to estimate the other terms: the accuracy of declared languages and each host's
language distribution. Priors are smoothed hierarchically: host towards domain, domain towards URL
suffix, and suffix towards the whole crawl, reweighted in favour of the suffix's country language.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from footfall.llm.language_model import LanguageModel
from footfall.operators.lookup import lookup
from footfall.sources.scratch import materialise

# Maps each language to the country-code suffixes where it is the primary language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Prior hyperparameters: the odds multiplier a country suffix gives its language, the assumed
# accuracy of declared languages, and the strength of each prior as a pseudo-count of votes.
_COUNTRY_ODDS = 20.0
_DECLARATION_ACCURACY_PRIOR = 0.8
_PRIOR_VOTES = 5.0

_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"://(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's id, ``lang``, ``confidence``, ``text_lang``, ``declared`` and ``host``.

    ``confidence`` is the posterior probability of ``lang``; ties are broken alphabetically. Signals
    that are null, empty or unknown to the model are ignored, so a page without letters has a null
    ``text_lang`` and is classified from the remaining signals. Pages are never truncated. A row's
    own vote is excluded from its priors; duplicate rows each cast a vote. Ids may be null, other
    columns are ignored, and empty input produces empty output.
    """
    languages = model.languages
    input_df = pages.select(id_col, url_col, html_col).toDF("id", "url", "html")
    signals = materialise(_extract_language_signals(input_df, model), "evidence")
    crawl_votes, declaration_accuracy = _compute_crawl_stats(signals, languages)
    host_votes = _aggregate_host_votes(signals, len(languages))
    scored = lookup(signals, host_votes, "host", spread="place", how="left")

    uniform = lit([1 / len(languages)] * len(languages))
    suffix_matches = [
        col("suffix").isin(*COUNTRY_SUFFIXES.get(lang, ())) for lang in languages
    ]
    country_odds = array(
        *(when(is_match, _COUNTRY_ODDS).otherwise(1.0) for is_match in suffix_matches)
    )
    crawl_prior = _smooth_votes(
        uniform, lit(crawl_votes), coalesce("suffix_votes", "vote")
    )
    scored = scored.withColumn(
        "prior", _normalise_weights(_multiply_arrays(crawl_prior, country_odds))
    )
    for group_votes, subgroup_votes in pairwise(
        map(col, ["suffix_votes", "domain_votes", "host_votes", "vote"])
    ):
        scored = scored.withColumn(
            "prior", _smooth_votes(col("prior"), group_votes, subgroup_votes)
        )

    mismatch_prob = (1 - declaration_accuracy) / max(1, len(languages) - 1)
    is_declared = [col("declared") == lang for lang in languages]
    markup_likelihood = array(
        *(
            when(is_match, declaration_accuracy).otherwise(mismatch_prob)
            for is_match in is_declared
        )
    )
    joint = _multiply_arrays(
        _multiply_arrays(col("prior"), markup_likelihood), coalesce("vote", uniform)
    )
    return scored.withColumn("joint", joint).select(
        col("id").alias(id_col),
        _most_likely_language(languages, col("joint")).alias("lang"),
        array_max(_normalise_weights(col("joint"))).alias("confidence"),
        _most_likely_language(languages, col("vote")).alias("text_lang"),
        "declared",
        "host",
    )


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's URL, markup and text signals. ``vote`` holds the text likelihoods."""

    def extract_lowercase(column: str, pattern: str) -> Column:
        return nullif(lower(regexp_extract(column, pattern, 1)), lit(""))

    return pages.select(
        "id",
        monotonically_increasing_id().alias("place"),
        extract_lowercase("url", _HOST_PATTERN).alias("host"),
        substring_index(extract_lowercase("url", _HOST_PATTERN), ".", -1).alias(
            "suffix"
        ),
        coalesce(
            *(extract_lowercase("html", pattern) for pattern in _DECLARATION_PATTERNS)
        ).alias("declared"),
        model.likelihoods(regexp_replace("html", _BOILERPLATE_PATTERN, " ")).alias(
            "vote"
        ),
    )


def _compute_crawl_stats(
    signals: DataFrame, languages: Sequence[str]
) -> tuple[list[float], float]:
    """Return crawl-wide vote totals and the probability that a declared language is correct."""
    position = array_position(lit(list(languages)), col("declared")).cast("int")
    agreement = get("vote", position - 1)
    votes, agreement_sum, declared_count = signals.agg(
        _sum_votes("vote", len(languages)), F.sum(agreement), count(agreement)
    ).first()
    return votes, (
        (agreement_sum or 0) + _DECLARATION_ACCURACY_PRIOR * _PRIOR_VOTES
    ) / (declared_count + _PRIOR_VOTES)


def _aggregate_host_votes(signals: DataFrame, num_languages: int) -> DataFrame:
    """Return vote totals for each host, its domain (the last two labels) and its suffix."""
    domain = substring_index("host", ".", -2).alias("domain")
    hosts = signals.filter(isnotnull("host")).groupBy("host", domain, "suffix")
    hosts = materialise(
        hosts.agg(_sum_votes("vote", num_languages).alias("host_votes")), "hosts"
    )
    result = hosts
    for level in ("domain", "suffix"):
        votes = _sum_votes("host_votes", num_languages).alias(f"{level}_votes")
        level_totals = materialise(hosts.groupBy(level).agg(votes), f"{level}-votes")
        result = lookup(result, level_totals, level, spread="host")
    return materialise(result.drop("domain", "suffix"), "host-votes")


def _sum_votes(column: str, num_languages: int) -> Column:
    sums = (F.sum(col(column)[index]) for index in range(num_languages))
    return array(*(coalesce(total, lit(0.0)) for total in sums))


def _smooth_votes(prior: Column, group_votes: Column, subgroup_votes: Column) -> Column:
    """Return the Dirichlet posterior mean given a group's votes, excluding the row's subgroup.

    The subgroup's votes are counted at the next level down, so this avoids double counting.
    """

    def pseudo_count(prior_prob: Column, index: Column) -> Column:
        other_votes = group_votes[index] - coalesce(subgroup_votes[index], lit(0.0))
        return greatest(other_votes, lit(0.0)) + _PRIOR_VOTES * prior_prob

    return _normalise_weights(transform(prior, pseudo_count))


def _multiply_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _normalise_weights(weights: Column) -> Column:
    return aggregate(
        weights,
        lit(0.0),
        lambda total, weight: total + weight,
        lambda total: transform(weights, lambda weight: weight / total),
    )


def _most_likely_language(languages: Sequence[str], weights: Column) -> Column:
    position = array_position(weights, array_max(weights)).cast("int")
    return get(lit(list(languages)), position - 1)
