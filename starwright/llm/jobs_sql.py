"""DuckDB reference queries for testing the results of :mod:`starwright.llm.jobs`, where SQL can express them."""

_TEXTS_SQL = "SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text FROM documents"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


BASE_LICENSE_PHRASES = rf"""
    WITH split AS MATERIALIZED (
        SELECT row_id, doc_id, regexp_extract_all({_lower("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM ({_TEXTS_SQL})
    ),
    phrases(label, phrase) AS (
        VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
            ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
    ),
    places AS (
        SELECT row_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1 : i + len(phrase)] = phrase]) AS place
        FROM split JOIN phrases ON list_has_all(words, phrase)
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
        max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN places USING (row_id) GROUP BY row_id, doc_id"""

TEXT_STATISTICS = f"""
    WITH split AS MATERIALIZED (
        SELECT *, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
            [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
        FROM ({_TEXTS_SQL})
    ),
    windows AS (
        SELECT row_id, unnest(range(len(words) - 2)) AS place,
            unnest(list_zip(words, words[2:], words[3:], true)) AS three
        FROM split
    ),
    repeats AS (
        SELECT row_id, count(DISTINCT place + step) AS n
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, three) > 1), range(3) AS steps(step)
        GROUP BY row_id
    )
    SELECT doc_id, len(words) AS n_words, length(text) - length(regexp_replace(text, {_WORD_PATTERN}, '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (row_id)"""

REMAINING_LINES = rf"""
    WITH lines AS MATERIALIZED (
        SELECT *, {_lower(r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')")} AS line_key
        FROM (
            SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
            FROM (SELECT *, string_split(text, chr(10)) AS parts FROM ({_TEXTS_SQL}))
        )
    ),
    repeated AS (
        SELECT line_key, max(doc_id) AS keeper FROM lines WHERE length(line_key) >= 20
        GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (keeper IS NULL OR doc_id = keeper), ''))
            AS kept_sha256
    FROM lines LEFT JOIN repeated USING (line_key) GROUP BY row_id, doc_id"""

SHINGLE_COMPONENTS = f"""
    WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_lower("text")}, {_WORD_PATTERN}) AS words FROM ({_TEXTS_SQL})),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i : i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))])
                AS shingle
        FROM split WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
    common AS (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT source, target FROM common JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
        WHERE 100 * shared >= 80 * (a.n + b.n - shared)
    ),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, target FROM reach JOIN links ON other = source
    )
    SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id,
        count(*) OVER (PARTITION BY component_id) AS component_size
    FROM documents LEFT JOIN sizes USING (doc_id)
    JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)"""

RESPONSES_AND_REVISITS = """
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        if(row_number() OVER copies = 1, 'response', 'revisit') AS record_type,
        if(row_number() OVER copies = 1, NULL, first_value(page_id) OVER copies) AS refers_to
    FROM pages WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id)"""


def _escaped_length(expr: str) -> str:
    return rf"length({expr}) + len(regexp_extract_all({expr}, '<\\*(/?turn|say)>'))"


CONVERSATION_DIGESTS = f"""
    SELECT conv_id, n_turns, sha256(turns) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
        formatted_chars
    FROM (
        SELECT conv_id, count(*) AS n_turns,
            sum(
                length('<say>') + {_escaped_length("text")}
                + if(continues, 0, length('<turn></turn>' || chr(10)) + {_escaped_length("role")})
            )::BIGINT AS formatted_chars,
            string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS turns,
            coalesce(string_agg(text, '' ORDER BY turn, text) FILTER (role = 'assistant'), '') AS loss
        FROM (
            SELECT *, role = lag(role) OVER (PARTITION BY conv_id ORDER BY turn, role, text) AS continues
            FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
        )
        GROUP BY conv_id
    )"""
