-- Without the position and the paths, whose values are arbitrary.
SELECT
    'node' AS kind, label_text AS name,
    concat_ws(
        ',', ':ID',
        if(count(element.name) > 0, 'name:string', NULL),
        if(count(element.founded) > 0, 'founded:int', NULL),
        if(count(element.score) > 0, 'score:float', NULL),
        if(count(element.active) > 0, 'active:boolean', NULL),
        if(count(element.aliases) > 0, 'aliases:string[]', NULL),
        if(count(element.award_years) > 0, 'award_years:int[]', NULL),
        if(count(element.notes) > 0, 'notes:string', NULL),
        ':LABEL'
    ) AS header_line,
    count(*) AS n_records
FROM view_labelled_nodes element GROUP BY label_text
UNION ALL SELECT
    'relationship', rel_type,
    concat_ws(
        ',', ':START_ID', ':END_ID',
        if(count(element.since_year) > 0, 'since_year:int', NULL),
        if(count(element.fee) > 0, 'fee:int', NULL),
        if(count(element.stake) > 0, 'stake:float', NULL),
        if(count(element.territories) > 0, 'territories:string[]', NULL),
        ':TYPE'
    ),
    count(*)
FROM trade_edges element GROUP BY rel_type
