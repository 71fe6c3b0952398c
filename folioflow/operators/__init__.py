"""DataFrame -> DataFrame operators: prices, holdings, transactions, valuation, quality, expectations."""
