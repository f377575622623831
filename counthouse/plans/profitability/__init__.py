"""Profitability: margins, commissions and allocated capital per client unit and product."""
