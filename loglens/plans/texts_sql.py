"""Oracle SQL (DuckDB dialect) for the text jobs, over views ``play_lines``
and ``comedies``. Used as test oracles."""

_WORD = "'[A-Za-z0-9_]+'"

PLAY_WORDS = f"""
WITH t AS (SELECT play_file, unnest(regexp_extract_all(line, {_WORD})) AS word FROM play_lines)
"""

WORD_TOKENS = PLAY_WORDS + "SELECT word FROM t"

WORD_COUNT = PLAY_WORDS + "SELECT word, count(*) AS cnt FROM t GROUP BY 1"

LONG_WORD_COUNT = PLAY_WORDS + """
SELECT lower(word) AS word, count(*) AS cnt FROM t WHERE length(word) > 3 GROUP BY 1
"""

TOP_WORDS = PLAY_WORDS + """
, c AS (SELECT word, count(*) AS cnt FROM t GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM c ORDER BY cnt DESC, word LIMIT 20
"""

WORD_COUNT_PER_PLAY = PLAY_WORDS + "SELECT play_file, word, count(*) AS cnt FROM t GROUP BY 1, 2"

WORD_DOCUMENT_FREQUENCY = PLAY_WORDS + """
SELECT lower(word) AS word, count(DISTINCT play_file) AS plays, count(*) AS cnt
FROM t WHERE length(word) > 3 GROUP BY 1
"""

TEXT_LINE_COUNT = f"""
SELECT play_file, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(line, '[^ \\t]')) AS nonblank,
       CAST(sum(len(regexp_extract_all(line, {_WORD}))) AS BIGINT) AS words
FROM play_lines GROUP BY 1
"""

CATALOG_WORD_COUNT = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(line_data, {_WORD})) AS word FROM comedies WHERE line_data IS NOT NULL)
GROUP BY 1
"""

TABLE_LINE_COUNT = "SELECT count(line_data) AS cnt FROM comedies"

READ_TEXT_LINES = "SELECT line FROM play_lines"

PLAY_SEARCH_INDEX = """
WITH w AS (SELECT play_file, line_no, unnest(regexp_extract_all(lower(regexp_replace(line, '[^A-Za-z0-9_]', ' ', 'g')), '[a-z0-9_]+')) AS word
           FROM play_lines),
p AS (SELECT word, play_file, count(*) AS cnt, list_sort(list(DISTINCT line_no)) AS lines FROM w GROUP BY 1, 2)
SELECT word, play_file, cnt, lines,
       cnt * ln((SELECT count(DISTINCT play_file) FROM play_lines)::DOUBLE / count(*) OVER (PARTITION BY word)) AS weight
FROM p
"""

PLAY_SPEECHES = r"""
WITH k AS (
  SELECT *, trim(line, ' ') AS t, CASE WHEN starts_with(t, 'ACT ') THEN 'h' WHEN regexp_full_match(t, '[A-Z][A-Z ]*\.') THEN 's'
                WHEN starts_with(t, '[') OR t = 'Exeunt.' THEN 'd' WHEN t = '' THEN 'b' ELSE 'x' END AS kind
  FROM play_lines),
r AS (
  SELECT *, count(*) FILTER (kind = 's') OVER w AS speech_no, last_value(CASE WHEN kind IN ('s', 'h') THEN kind END IGNORE NULLS) OVER w AS part,
         last_value(CASE WHEN kind = 'h' THEN t END IGNORE NULLS) OVER w AS scene
  FROM k WINDOW w AS (PARTITION BY play_file ORDER BY line_no ROWS UNBOUNDED PRECEDING))
SELECT play_file, speech_no, any_value(scene) AS scene, max(t[:-2]) FILTER (kind = 's') AS speaker, count(*) FILTER (kind = 'x') AS line_cnt,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (kind = 'x'), '') AS content
FROM r WHERE part = 's' GROUP BY 1, 2
"""

WORD_COLLOCATIONS = f"""
WITH l AS (SELECT list_transform(regexp_extract_all(line, {_WORD}), lambda x: lower(x)) AS w FROM play_lines),
p AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM l WHERE len(w) > 1),
c AS (SELECT first_word, second_word, count(*) AS cnt FROM p GROUP BY 1, 2)
SELECT first_word, second_word, cnt,
       cnt * (SELECT count(*) FROM p)::DOUBLE / (sum(cnt) OVER (PARTITION BY first_word)::DOUBLE * sum(cnt) OVER (PARTITION BY second_word)) AS lift
FROM c
"""

CATALOG_LOAD_AUDIT = """
WITH f AS (SELECT line, count(*) AS n FROM play_lines GROUP BY 1), t AS (SELECT line_data, count(*) AS n FROM comedies GROUP BY 1)
SELECT coalesce(line, line_data) AS line, coalesce(f.n, 0) AS in_files, coalesce(t.n, 0) AS in_table
FROM f FULL JOIN t ON line = line_data WHERE f.n IS DISTINCT FROM t.n
"""
