-- Issues-table rule: number of loans already in default at issue, coloured yellow when positive.
SELECT 'issues_qt1' AS rule_id, 'Defaulted at issue' AS name,
       printf('Issued loans already in default at the issue month: %d', count_if(cur_default = 1)) AS description,
       count_if(cur_default = 1)::DOUBLE AS value,
       CASE WHEN count_if(cur_default = 1) > 0 THEN 'yellow' ELSE 'green' END AS color
FROM issues
