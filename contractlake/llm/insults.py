"""A seed lexicon for detecting obvious abuse before any labelled data is available."""

# Common insults in English, German, French and Spanish. Terms within one edit of an everyday
# word are listed as stems, which match by exact prefix only.
_INSULTS = """
    asshole bastard* bitch* dickhead douchebag dumbass fucker* idiot imbecile moron* motherfucker
    scumbag shithead stupid wanker*
    arschloch drecksau dummkopf hurensohn schwachkopf* vollidiot wichser*
    connard* connasse* enculé* enfoiré* imbécile salaud*
    cabrón* estúpido gilipollas imbécil malparido pendejo*
""".split()

# These terms use a fixed weight, whereas learned terms are weighted by observed counts.
COMMON_INSULTS = dict.fromkeys(_INSULTS, 0.7)

# Harmless words and names that would otherwise be false positives.
DEFAULT_ALLOWLIST = frozenset(
    "bastardised bastardized deckhead idiom morone moroni".split()
)
