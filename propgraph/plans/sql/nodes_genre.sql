SELECT
    xor(list_reduce(
        list_prepend(0::BIGINT, flatten(list_transform(
            list_transform(regexp_extract_all(name, '(?s).'), lambda letter: unicode(letter)::BIGINT),
            lambda point: if(point < 65536, [point], [55296 + (point - 65536) // 1024, 56320 + point % 1024])
        ))),
        lambda state, unit: (state * 31 + unit) % 4294967296
    ), 2147483648) - 2147483648 AS id,
    name
FROM (SELECT DISTINCT unnest(genre_list) AS name FROM view_titles)
