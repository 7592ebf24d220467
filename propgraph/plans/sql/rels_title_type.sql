SELECT
    movie_id,
    xor(list_reduce(
        list_prepend(0::BIGINT, flatten(list_transform(
            list_transform(regexp_extract_all(title_type, '(?s).'), lambda letter: unicode(letter)::BIGINT),
            lambda point: if(point < 65536, [point], [55296 + (point - 65536) // 1024, 56320 + point % 1024])
        ))),
        lambda state, unit: (state * 31 + unit) % 4294967296
    ), 2147483648) - 2147483648 AS type_id,
    title_type AS type_name
FROM view_titles WHERE movie_id IS NOT NULL AND title_type <> ''
