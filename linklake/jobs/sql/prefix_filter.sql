${rule_matches}
