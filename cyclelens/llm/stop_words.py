"""Common stop words in English, German, French and Spanish."""

STOP_WORDS = tuple(dict.fromkeys("""
        a an and are as at be by for from has have in is it not of on or that the this to was were will with
        als auch auf das dem den der des die ein eine es für im ist mit nicht sich sie und von zu
        au ce dans de des du en est et il la le les ne par pas pour que qui sur un une
        al con de del el en es la las lo los no para por que se su un una y
        """.split()))
