ORDER BY round(score, 9) DESC, doc_order
