"""DuckDB reference queries for the parts of the corpus queries expressible in SQL; tests compare results against them."""

WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

QUALITY_SIGNALS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {WORDS_SQL} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS passage
    FROM placed
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

URL_RULE_MATCHES = """
WITH addresses AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(domain, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""

SOURCE_SIZES = f"""
SELECT doc_id, len({WORDS_SQL}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM documents
"""

# Only valid for pages with a single `article` element that contains all of the main text and nothing else.
ARTICLE_TEXTS = r"""
WITH articles AS (
    SELECT page_id, regexp_extract(coalesce(html, ''), '(?s)<article>(.*)</article>', 1) AS html FROM pages),
cut AS (
    SELECT page_id, [trim(regexp_replace(block, '(\s|<b>|<br>)+', ' ', 'g'))
                     FOR block IN regexp_split_to_array(html, '</?(p|h1)>')] AS blocks
    FROM articles)
SELECT page_id, coalesce(array_to_string([block FOR block IN blocks IF block != ''], chr(10)), '')
                    .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                    .regexp_replace('&amp;?', '&', 'g') AS text,
       length(text) AS n_chars
FROM cut
"""
