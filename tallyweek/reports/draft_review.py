"""Validate each claim in draft client updates against the workbooks.

A draft's *facts* are its company's rows from ``sheets.compare_last_two_periods``, keeping the first row per metric.
Each metric mentioned in the draft starts a *claim*, which extends to the next metric, line break or sentence end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    exists,
    explode,
    flatten,
    greatest,
    last,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    signum,
    struct,
    substr,
    translate,
    when,
)

from tallyweek.functions.numbers import or_zero
from tallyweek.functions.text import format_template, one_line, fill_null_text
from tallyweek.operators.frames import look_up, top_k, union_all
from tallyweek.operators.terms import (
    EVERYWHERE,
    glossary_terms,
    name_terms,
    split_at_terms,
)
from tallyweek.reports.client_updates import CLIENT_KEY, build_formal_updates
from tallyweek.workspace import checkpoint_to_table

_CLAIM_DELIMITER_PATTERN = r"(?U)\R|[.;!?]\s"
# Capture groups: preceding preposition, sign, number, decimal digits and percent sign.
_FIGURE_PATTERN = r"(?U)(?:\b(from|to|at)\s++)?([-+]\$?|\$[-+]?|)([0-9]++(?:,[0-9]{3}(?![0-9]))*+(?:\.([0-9]++))?)(%?)"
# Phrases stating that a period's value is missing.
_MISSING_LATEST_PATTERN = r"\b(was not reported|has no figure for the latest period)\b"
_MISSING_PREVIOUS_PATTERN = r"\bwith no figure for the previous period\b"
# Allowlist of words that make no claim. Any other word outside the glossary could make one, so it blocks approval.
_NEUTRAL_WORDS = (
    "a and are at by changed figures for from in is of on period points stood taken the they to updated was week "
    "went were while workbook"
).split()
_DIRECTION_SIGNS = {"up": 1, "down": -1, "flat": 0}


def check_claims(
    drafts_df: DataFrame, glossary_df: DataFrame, growth_df: DataFrame
) -> DataFrame:
    """Return one row per claim, numbered within its draft, with flags for an incorrect figure or direction.

    A figure after "from" is compared with the previous value, and one after "to" or "at" with the latest.
    Any other figure is compared with the percent growth if it has a percent sign, or else with the difference,
    using absolute values unless the figure is signed. The tolerance is half a unit of its last digit.
    """
    claims_df = _validate_segments(
        drafts_df, glossary_df, _deduplicate_facts(growth_df)
    ).filter(col("metric").isNotNull())
    error_flags = (
        bool_or(name).alias(name) for name in ("wrong_figure", "wrong_direction")
    )
    return claims_df.groupBy("draft_id", "claim_no", "metric").agg(*error_flags)


def review_drafts(
    drafts_df: DataFrame, glossary_df: DataFrame, growth_df: DataFrame
) -> DataFrame:
    """Return each draft's findings, its ``approved`` flag and the ``message`` to send.

    A draft is approved only if it makes a verified claim on every measured metric and has no findings,
    so unverifiable wording never passes. Rejected drafts are rewritten from their facts.
    """
    facts_df = _deduplicate_facts(growth_df)
    kind = col("kind")
    in_claim = col("metric").isNotNull()

    def count_flagged_claims(flag_col: str) -> Column:
        return count_distinct(when(col(flag_col), col("claim_no")))

    has_assertion = kind.isin(*_DIRECTION_SIGNS) | col("claimed").rlike("[0-9]")
    is_unsupported = (kind.isin(*_DIRECTION_SIGNS) & ~in_claim) | col(
        "unclaimed"
    ).rlike("[0-9]")
    unmatched_text = concat_ws(
        " ",
        regexp_replace(
            "claimed", f"{_MISSING_LATEST_PATTERN}|{_MISSING_PREVIOUS_PATTERN}", ""
        ),
        "unclaimed",
    )
    unknown_words = array_except(
        regexp_extract_all(unmatched_text, lit(r"[\p{L}\p{N}&&[^0-9]]+"), 0),
        lit(_NEUTRAL_WORDS),
    )
    all_unknown_words = array_sort(array_distinct(flatten(collect_list(unknown_words))))
    is_falsely_reported_missing = (
        col("claimed").rlike(_MISSING_LATEST_PATTERN) & col("latest_value").isNotNull()
    ) | (
        col("claimed").rlike(_MISSING_PREVIOUS_PATTERN)
        & col("previous_value").isNotNull()
    )
    findings_df = (
        _validate_segments(drafts_df, glossary_df, facts_df)
        .withColumn("wrong_figure", col("wrong_figure") | is_falsely_reported_missing)
        .groupBy("draft_id")
        .agg(
            F.max("claim_no").alias("claims"),
            count_flagged_claims("wrong_figure").alias("wrong_figures"),
            count_flagged_claims("wrong_direction").alias("wrong_directions"),
            count_if(is_unsupported).alias("unsupported_statements"),
            count_distinct(
                when(has_assertion & col("difference").isNotNull(), col("metric"))
            ).alias("covered"),
            _any((kind == "informal") | col("gap").rlike(r"!|\p{So}")).alias(
                "informal"
            ),
            _any(kind == "framing").alias("framed"),
            _any(kind == "cause").alias("assumes_causes"),
            _any((kind == "company") & (col("meaning") != col("company"))).alias(
                "names_others"
            ),
            array_join(all_unknown_words, " ").alias("unknown_words"),
        )
    )
    measured_count = (col("rising") + col("falling") + col("flat")).alias("measured")
    rewrites_df = build_formal_updates(facts_df).select(
        *CLIENT_KEY, measured_count, "message"
    )
    count_cols = [
        "wrong_figures",
        "wrong_directions",
        "unsupported_statements",
        "omitted_metrics",
    ]
    flag_cols = ["informal", "framed", "assumes_causes", "names_others"]
    is_approved = (
        (greatest(*count_cols) == 0)
        & ~greatest(*flag_cols)
        & (col("unknown_words") == "")
        & (col("claims") > 0)
    )
    no_data_message = format_template(
        "No figures were reported for {whom}.",
        whom=fill_null_text(col("company"), "this client"),
    )
    return (
        look_up(
            drafts_df.select("draft_id", *CLIENT_KEY, "draft")
            .hint("merge")
            .join(findings_df, "draft_id"),
            rewrites_df,
            CLIENT_KEY,
        )
        .withColumn("omitted_metrics", or_zero("measured") - col("covered"))
        .select(
            "draft_id",
            *CLIENT_KEY,
            "claims",
            *count_cols,
            *flag_cols,
            "unknown_words",
            is_approved.alias("approved"),
            coalesce(
                when(is_approved, col("draft")), "message", one_line(no_data_message)
            ).alias("message"),
        )
    )


def _deduplicate_facts(growth_df: DataFrame) -> DataFrame:
    return checkpoint_to_table(
        top_k(growth_df, [*CLIENT_KEY, "metric"], ["row_no"], 1).drop("place")
    )


def _validate_segments(
    drafts_df: DataFrame, glossary_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Return one row per matched term, with the text that follows it in ``gap``.

    Rows inside a claim carry the ``metric``, its facts and the ``wrong_figure`` and ``wrong_direction`` flags.
    ``gap`` is split into the part inside the claim (``claimed``) and the remainder (``unclaimed``).
    """
    workbook_scope = col("workbook_id").cast("string")
    client_scope = concat(workbook_scope, lit("/"), "company")
    labels_df = facts_df.select(
        *CLIENT_KEY, explode(array("previous_label", "latest_label")).alias("label")
    )
    vocabulary_dfs = [
        name_terms(facts_df, "company", "company", 0, workbook_scope),
        name_terms(facts_df, "metric", "metric", 1, client_scope),
        name_terms(labels_df, "label", "label", 2, client_scope),
        glossary_terms(glossary_df, "review", 3),
    ]
    scopes = array_compact(array(lit(EVERYWHERE), workbook_scope, client_scope)).alias(
        "scopes"
    )
    texts_df = drafts_df.select(
        col("draft_id").alias("text_id"),
        *CLIENT_KEY,
        col("draft").alias("text"),
        scopes,
    )
    segments_df = (
        split_at_terms(texts_df, union_all(vocabulary_dfs))
        .select(
            col("text_id").alias("draft_id"),
            *CLIENT_KEY,
            posexplode("segments").alias("at", "segment"),
        )
        .select(
            "draft_id",
            *CLIENT_KEY,
            "at",
            "segment.*",
            regexp_instr("segment.gap", lit(_CLAIM_DELIMITER_PATTERN)).alias("stop"),
        )
    )

    draft_window = Window.partitionBy("draft_id").orderBy("at")
    starts_claim = col("kind") == "metric"
    claim_start = last(
        when(starts_claim, struct("at", "meaning")), ignorenulls=True
    ).over(draft_window)
    last_delimiter_pos = F.max(when(col("stop") > 0, col("at"))).over(
        draft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    metric = when(
        claim_start["at"] > coalesce(last_delimiter_pos, lit(-1)),
        claim_start["meaning"],
    )
    claimed_length = (
        when(metric.isNull(), 0)
        .when(col("stop") > 0, col("stop") - 1)
        .otherwise(length("gap"))
    )
    claim_no = count_if(starts_claim).over(draft_window).cast("int")
    annotated_df = segments_df.withColumns(
        {"claim_no": claim_no, "metric": metric, "reach": claimed_length}
    )
    annotated_df = annotated_df.withColumns(
        {"claimed": left("gap", "reach"), "unclaimed": substr("gap", col("reach") + 1)}
    )

    # A term such as "due to" can end in the preposition that determines which value the next figure refers to.
    trailing_preposition = when(col("last").isin("from", "to", "at"), col("last"))
    figures = regexp_extract_all(
        concat_ws("", trailing_preposition, "claimed"), lit(_FIGURE_PATTERN), 0
    )
    wrong_pct = col("pct").isNotNull() & _exceeds_rounding_tolerance(
        col("pct"), col("growth_pct"), lit(0)
    )
    wrong_figure = exists(figures, _is_incorrect_figure) | wrong_pct
    direction = coalesce(
        *(when(col("kind") == kind, sign) for kind, sign in _DIRECTION_SIGNS.items())
    )
    wrong_direction = direction.isNotNull() & ~direction.eqNullSafe(
        signum("difference")
    )
    in_claim = col("metric").isNotNull()
    return look_up(
        annotated_df, facts_df.hint("merge"), [*CLIENT_KEY, "metric"]
    ).withColumns(
        {
            "wrong_figure": in_claim & wrong_figure,
            "wrong_direction": in_claim & wrong_direction,
        }
    )


def _is_incorrect_figure(figure: Column) -> Column:
    preposition, sign, digits, decimals, percent_sign = (
        regexp_extract(figure, _FIGURE_PATTERN, group) for group in range(1, 6)
    )
    stated = when(sign.contains("-"), -1).otherwise(1) * translate(
        digits, ",", ""
    ).try_cast("double")
    change = when(percent_sign != "", col("growth_pct")).otherwise(col("difference"))
    actual = (
        when(preposition == "from", col("previous_value"))
        .when(preposition != "", col("latest_value"))
        .when(sign.rlike("[-+]"), change)
        .otherwise(F.abs(change))
    )
    return _exceeds_rounding_tolerance(stated, actual, length(decimals))


def _exceeds_rounding_tolerance(
    stated: Column, actual: Column, decimals: Column
) -> Column:
    return ~(F.abs(stated - actual) <= 0.501 * F.pow(10, -decimals)).eqNullSafe(True)


def _any(condition: Column) -> Column:
    return count_if(condition) > 0
