"""DataFrame operators: skew-safe ordered series, indicators, signal rules, orders and
ledgers, shared-cash fills, scans, risk metrics, portfolio roll-ups and user rules."""
