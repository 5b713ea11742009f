"""Lowercase stop word lists for English, German, French and Spanish."""

# Articles and forms of "to be" and "to have": frequent in prose, rare in menus and ads.
ANCHOR_WORDS = frozenset("""
    a an the is are was were be been has have had
    der die das den dem des ein eine einen ist sind war hat haben
    le la les un une du est sont était ont
    el los las una unos del es son era han
    """.split())

# The anchor words plus prepositions, conjunctions and pronouns.
STOP_WORDS = ANCHOR_WORDS | frozenset("""
    of and to in that it for on with as this by at from or but not he she they we you i its their
    und von zu mit sich auf für im nicht als auch aus bei nach oder er sie wir ich
    de et en que pour qui dans au aux sur par pas avec ce il elle ne ou plus
    y se por con no para su al lo como más pero sus o
    """.split())
