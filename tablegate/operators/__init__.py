"""DataFrame operators: typing, rules, validation, code lists and analytics."""
