-- DuckDB counts edits in bytes, so each pair's characters are first respelled as single bytes.
WITH named AS (
    SELECT customer_id, birthdate,
           string_split(translate(first_name || ' ' || last_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz'), '') AS letters
    FROM dim_customers_corrected
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL)
SELECT customer_id_a, customer_id_b, birthdate,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN letters_a], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN letters_b], '')
       )::INTEGER AS distance
FROM (SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.birthdate,
             a.letters AS letters_a, b.letters AS letters_b,
             list_sort(list_distinct(a.letters || b.letters)) AS alphabet
      FROM named a JOIN named b ON a.birthdate = b.birthdate AND a.customer_id < b.customer_id)
WHERE distance <= 2
