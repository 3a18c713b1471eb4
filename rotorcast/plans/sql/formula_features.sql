-- The gateway feature columns of 'label ~ .': every parsed column but the label, in order.
WITH t AS (
    SELECT value AS line, string_split(rtrim(value, ' '), ' ') AS tok FROM training_text
),
p AS (
    SELECT line, len(tok) AS n, tok[1] AS l,
           tok[4] AS s3, tok[5] AS s4, tok[6] AS s5, tok[7] AS s6, tok[8] AS s7, tok[9] AS s8
    FROM t
),
q AS (
    SELECT line, n,
           coalesce(contains(s3, ':'), false) AS c3, coalesce(contains(s4, ':'), false) AS c4, coalesce(contains(s5, ':'), false) AS c5, coalesce(contains(s6, ':'), false) AS c6, coalesce(contains(s7, ':'), false) AS c7, coalesce(contains(s8, ':'), false) AS c8,
           CASE WHEN regexp_matches(l, '^[ \t\r]*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)[ \t\r]*$') THEN TRY_CAST(regexp_replace(l, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS DOUBLE) END AS lv,
           CASE WHEN regexp_matches(string_split(s3, ':')[2], '^[ \t\r]*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)[ \t\r]*$') THEN TRY_CAST(regexp_replace(string_split(s3, ':')[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS DOUBLE) END AS v3, CASE WHEN regexp_matches(string_split(s4, ':')[2], '^[ \t\r]*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)[ \t\r]*$') THEN TRY_CAST(regexp_replace(string_split(s4, ':')[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS DOUBLE) END AS v4, CASE WHEN regexp_matches(string_split(s5, ':')[2], '^[ \t\r]*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)[ \t\r]*$') THEN TRY_CAST(regexp_replace(string_split(s5, ':')[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS DOUBLE) END AS v5, CASE WHEN regexp_matches(string_split(s6, ':')[2], '^[ \t\r]*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)[ \t\r]*$') THEN TRY_CAST(regexp_replace(string_split(s6, ':')[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS DOUBLE) END AS v6, CASE WHEN regexp_matches(string_split(s7, ':')[2], '^[ \t\r]*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)[ \t\r]*$') THEN TRY_CAST(regexp_replace(string_split(s7, ':')[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS DOUBLE) END AS v7, CASE WHEN regexp_matches(string_split(s8, ':')[2], '^[ \t\r]*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)[ \t\r]*$') THEN TRY_CAST(regexp_replace(string_split(s8, ':')[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS DOUBLE) END AS v8
    FROM p
),
r AS (
    SELECT *, CASE WHEN n < 9 THEN 'too_few_tokens'
                   WHEN NOT (c3 AND c4 AND c5 AND c6 AND c7 AND c8) THEN 'no_colon'
                   WHEN lv IS NULL OR v3 IS NULL OR v4 IS NULL OR v5 IS NULL OR v6 IS NULL OR v7 IS NULL OR v8 IS NULL THEN 'not_a_number' END AS reason
    FROM q
)
SELECT lv AS label, v3 AS rpm, v4 AS voltage, v5 AS current, v6 AS temp, v7 AS db, v8 AS vibration FROM r WHERE reason IS NULL
