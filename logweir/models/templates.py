"""Mine log templates to group messages that differ only in variables such as numbers or names.

A message's *shape* is its token list with every token that contains a digit masked. Any other position
is variable if many token lists differ only at that position. To avoid pairwise comparisons, each
position is grouped by a hash of all the other tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.sql import exprs, with_column_computed_once, with_exprs
from logweir.functions.text import has_digit
from logweir.operators.joins import lookup_join
from logweir.session import materialize

WILDCARD = "<*>"
MIN_VARIANTS = 10
MIN_TOKENS = 4

# Placeholder in a shape for any token that contains a digit. It cannot collide with an unmasked token.
_NUMBER_TOKEN = "0"
_TOKEN_JOIN_KEYS = ["length", "position", "token"]


def _tokenize(text_col: str) -> str:
    return rf"regexp_extract_all({text_col}, r'\S+', 0)"


def _find_variable_positions(token_lists: DataFrame, min_variants: int) -> DataFrame:
    """Find, per shape, the positions where at least ``min_variants`` otherwise identical ``token_lists`` differ.

    Positions found in raw messages are ``certain``. Those found only in shapes are just ``likely``.
    """
    seeds = (1, 2)
    digests = [
        f"aggregate(transform(tokens, (t, i) -> xxhash64({seed}, i, t)), 0L, (a, b) -> a ^ b)"
        for seed in seeds
    ]
    # XOR removes one token from the 128-bit digest, so the cost is linear in the list length rather than quadratic.
    context_hashes = [
        f"digest[{i}] ^ xxhash64({seed}, position, token) AS others_{i}"
        for i, seed in enumerate(seeds)
    ]
    context_keys = ["is_shape", "position", "others_0", "others_1"]
    positions = (
        with_column_computed_once(
            token_lists.filter(f"size(tokens) >= {MIN_TOKENS}"),
            "digest",
            f"array({', '.join(digests)})",
        )
        .selectExpr(
            "shape_id", "is_shape", "digest", "posexplode(tokens) AS (position, token)"
        )
        .selectExpr(
            "shape_id",
            "is_shape",
            "position",
            f"{has_digit('token')} AS is_number",
            *context_hashes,
        )
    )
    # Positions that hold only numbers are already masked, and excluding them keeps this table small.
    variants = positions.groupBy(*context_keys).agg(
        *exprs("count(*) AS variants", "bool_and(is_number) AS only_numbers")
    )
    variable_contexts = materialize(
        variants.filter(f"variants >= {min_variants} AND NOT only_numbers").select(
            context_keys
        )
    )
    return (
        lookup_join(
            positions.filter("NOT is_number"),
            variable_contexts,
            context_keys,
            "left_semi",
        )
        .groupBy("shape_id")
        .agg(
            *exprs(
                "collect_set(position) FILTER (WHERE NOT is_shape) AS certain",
                "collect_set(position) AS likely",
            )
        )
    )


def _wildcard_mask(positions: str) -> str:
    return f"transform(shape, (token, i) -> token = '{_NUMBER_TOKEN}' OR array_contains({positions}, i) IS TRUE)"


def _render_template(tokens: str, mask: str) -> str:
    return f"array_join(zip_with({tokens}, {mask}, (token, blank) -> if(blank, '{WILDCARD}', token)), ' ')"


def _build_shape_templates(shapes: DataFrame) -> DataFrame:
    """Build templates, masking likely positions if at least half the tokens remain and the merged shapes vary there."""
    with_masks = with_exprs(
        shapes, cautious=_wildcard_mask("certain"), bold=_wildcard_mask("likely")
    )
    with_masks = with_exprs(
        with_masks,
        bold="if(2 * size(array_remove(bold, true)) >= size(bold), bold, cautious)",
    )
    candidates = with_column_computed_once(
        with_masks, "proposal_id", f"unhex(md5({_render_template('shape', 'bold')}))"
    )
    rejected = (
        candidates.selectExpr(
            "proposal_id",
            "posexplode(arrays_zip(shape, cautious, bold)) AS (position, slot)",
        )
        .filter("slot.bold")
        .groupBy("proposal_id", "position")
        .agg(
            *exprs(
                "NOT bool_and(slot.cautious) AND min(slot.shape) = max(slot.shape) AS unfounded"
            )
        )
        .filter("unfounded")
        .drop("position")
        .distinct()
    )
    template_expr = _render_template("shape", "if(unfounded, cautious, bold)")
    flagged = lookup_join(candidates, materialize(rejected), "proposal_id")
    return flagged.selectExpr("shape_id", f"{template_expr} AS template")


def learn_templates(logs: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Learn templates and return ``(message, logs, template)`` for each distinct message."""
    by_message = logs.filter("message IS NOT NULL").groupBy("message")
    message_counts = by_message.agg(
        *exprs("count(*) AS logs", f"{_tokenize('message')} AS tokens")
    )
    with_shape = with_exprs(
        message_counts,
        shape=f"transform(tokens, token -> if({has_digit('token')}, '{_NUMBER_TOKEN}', token))",
    )
    messages = materialize(
        with_exprs(with_shape, shape_id="unhex(md5(array_join(shape, ' ')))")
    )
    unpivot_expr = "stack(2, false, tokens, true, shape) AS (is_shape, tokens)"
    token_lists = materialize(messages.selectExpr("shape_id", unpivot_expr).distinct())
    shapes = token_lists.filter("is_shape").selectExpr("shape_id", "tokens AS shape")
    shapes = materialize(
        shapes.join(
            _find_variable_positions(token_lists, min_variants), "shape_id", "left"
        )
    )
    return lookup_join(
        messages, materialize(_build_shape_templates(shapes)), "shape_id"
    ).select("message", "logs", "template")


def count_logs_by_template(message_templates: DataFrame) -> DataFrame:
    """Return the total log count for each learned template."""
    return message_templates.groupBy("template").agg(
        *exprs("sum(logs) AS template_logs")
    )


def _tokenize_texts(texts: DataFrame, text_col: str) -> DataFrame:
    return texts.selectExpr(
        text_col,
        f"unhex(md5({text_col})) AS text_id",
        f"{_tokenize(text_col)} AS tokens",
    )


def _explode_token_positions(texts: DataFrame) -> DataFrame:
    """Explode tokens with their 1-based positions, adding an empty sentinel token at position 0 of every text."""
    explode_expr = "posexplode(concat(array(''), tokens)) AS (position, token)"
    return texts.selectExpr("text_id", "size(tokens) AS length", explode_expr)


def _index_by_rarest_token(templates: DataFrame) -> DataFrame:
    """Index the wildcard mask of each tokenized template by its rarest literal token."""
    literals = _explode_token_positions(templates).filter(f"token != '{WILDCARD}'")
    return (
        lookup_join(
            literals, literals.groupBy(*_TOKEN_JOIN_KEYS).count(), _TOKEN_JOIN_KEYS
        )
        .groupBy("text_id")
        .agg(
            *exprs(
                f"min(struct(count, position = 0, struct({', '.join(_TOKEN_JOIN_KEYS)}) AS place)).place AS anchor"
            )
        )
        .join(templates, "text_id")
        .selectExpr(
            "anchor.*", f"transform(tokens, token -> token = '{WILDCARD}') AS blanks"
        )
        .distinct()
    )


def match_templates(logs: DataFrame, templates: DataFrame) -> DataFrame:
    """Add ``template``, the most specific match for the message in ``templates``, or null if none matches.

    A template can only match a message that has its rarest literal token at the same position. Using that
    token as a blocking key, each message is checked against a few wildcard masks instead of every template.
    """
    messages = _tokenize_texts(
        logs.filter("message IS NOT NULL").select("message").distinct(), "message"
    )
    mask_index = materialize(
        _index_by_rarest_token(_tokenize_texts(templates, "template"))
    )
    candidates = (
        _explode_token_positions(messages)
        .join(mask_index, _TOKEN_JOIN_KEYS)
        .join(messages, "text_id")
    )
    masked = with_exprs(
        candidates,
        template=_render_template("tokens", "blanks"),
        wildcards="size(array_remove(blanks, false))",
    )
    best_matches = (
        lookup_join(masked, templates.select("template"), "template", "left_semi")
        .groupBy("message")
        .agg(*exprs("min(struct(wildcards, template)).template AS template"))
    )
    return lookup_join(logs, materialize(best_matches), "message")


def count_template_traffic(logs: DataFrame, templates: DataFrame) -> DataFrame:
    """Count new logs by service and template. Unmatched logs are flagged ``novel`` and grouped by shape."""
    messages = logs.groupBy("service_name", "message").agg(
        *exprs("count(*) AS logs", "min(event_time_ms) AS first_ms")
    )
    mask_lambda = f"token -> if({has_digit('token')}, '{WILDCARD}', token)"
    shape_expr = f"array_join(transform({_tokenize('message')}, {mask_lambda}), ' ')"
    labelled = match_templates(materialize(messages), templates)
    return (
        with_exprs(
            labelled, pattern=f"nvl(template, {shape_expr})", novel="template IS NULL"
        )
        .groupBy("service_name", "pattern", "novel")
        .agg(
            *exprs(
                "sum(logs) AS logs", "count(*) AS messages", "min(first_ms) AS first_ms"
            )
        )
    )
