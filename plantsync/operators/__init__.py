"""DataFrame operators: backlog, stage rules, conforming, dedup and ids, work-item load, retention, recipes, reports, checks."""
