"""Credit risk: the borrower-profile indicator and reports on the loan book."""
