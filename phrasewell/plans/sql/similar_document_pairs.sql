WITH @corpus,
@cosines
SELECT * FROM cosines WHERE round(similarity, 9) >= 0.8
