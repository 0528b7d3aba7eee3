"""Layer builds, reports and quality checks.

    bronze     parse CSV extract lines into the six raw tables, with quarantine
    silver     clean the raw tables (latest row, code decoding, date decoding, amount repair, versions)
    gold       customer and product dimensions with surrogate keys, the sales fact, the flat table
    reports    sales reports on the flat table
    quality    checks that return their findings as tables, and the quality report
    profiles   small reviews of single cleaning rules (code mappings, key cleaning, date decoding)
    refresh    the whole run, layer by layer, restartable
"""
