"""Frequent function words of four languages."""

# English, German, French, Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was were which with you
    als am an auf aus bei das dem den der des die ein eine einen einer für hat im in ist mit nicht sich sie sind und von war wie wird zu zum zur
    au aux avec ce ces dans de des du elle en est et il la le les leur mais ne nous on ou par pas pour que qui sa se ses son sont sur un une
    al como con de del el ella en es esta este ha la las lo los más no o para pero por que se sin su sus un una y
    """.split()
)
STOP_BYTES = frozenset(w.encode() for w in STOP_WORDS)
