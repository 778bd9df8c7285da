-- levenshtein() counts bytes, so each character of a pair of names is first given one byte of its own.
WITH names AS (
    SELECT customer_code, province, string_split(upper(customer_name), '') AS letters
    FROM current_customers
),
pairs AS (
    SELECT a.customer_code AS code_a, b.customer_code AS code_b, a.province, a.letters AS letters_a,
        b.letters AS letters_b, list_distinct(a.letters || b.letters) AS alphabet
    FROM names a JOIN names b ON a.province = b.province AND a.customer_code < b.customer_code
    WHERE abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT code_a, code_b, province,
    levenshtein(
        array_to_string(list_transform(letters_a, lambda c: chr(list_position(alphabet, c))), ''),
        array_to_string(list_transform(letters_b, lambda c: chr(list_position(alphabet, c))), '')
    )::INTEGER AS distance
FROM pairs WHERE distance <= 2
