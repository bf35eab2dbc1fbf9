-- uses: baseline_rules, baseline_additive
SELECT pk_id, rules.category, if(rule_number < 6, rules.predicted, additive.predicted) AS predicted,
    if(rule_number < 6, 'rule', 'additive') AS decided_by
FROM baseline_rules rules JOIN baseline_additive additive USING (pk_id)
