"""DuckDB SQL equivalent of ``queries.quality_verdicts``, run against a ``documents`` view."""

from shardmill.llm.quality import RULES, STOP_WORDS, Rule


def _rule_failure_sql(rule: Rule) -> str:
    bounds = [
        (op, bound)
        for op, bound in (("<", rule.minimum), (">", rule.maximum))
        if bound is not None
    ]
    failure_condition = " OR ".join(
        f"{rule.count} {op} {bound} * {rule.per or 1}" for op, bound in bounds
    )
    return f"CASE WHEN {failure_condition} THEN '{rule.name}' END"


QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS wording
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS words_covered
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1)
    ) GROUP BY doc_id
), counts AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len([word FOR word IN words IF lower(word) IN {sorted(STOP_WORDS)}]) AS n_stop_words,
           coalesce(words_covered, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           n_lines - list_unique(lines) AS n_dup_lines,
           list_sum([length(line) FOR line IN lines]) AS line_chars,
           line_chars - list_sum([length(line) FOR line IN list_distinct(lines)]) AS dup_line_chars,
           len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines::BIGINT AS n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM (SELECT *, concat_ws(',', {", ".join(map(_rule_failure_sql, RULES))}) AS failed_rules FROM counts)
"""
