@corpus,
@saved,
@substring_hits,
@rank
