-- Each document's tokens and add-one unigram log10 probability, learned from six sevenths of them.
-- CRC-32 of the id's digits decides which are held out; 3988292384 is its reflected polynomial.
WITH numbered AS (
    SELECT
        row_number() OVER () AS place,
        doc_id,
        coalesce(xor(4294967295, list_reduce(
            list_transform(string_split(doc_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
            lambda crc, byte: list_reduce(
                range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte)
            ),
            4294967295
        )) % 7 = 2, false) AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS MATERIALIZED (
    SELECT place, doc_id, held_out,
        unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM numbered
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS words FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + words + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY place, doc_id, held_out, train_tokens
