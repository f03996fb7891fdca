"""Words that tell names of people from other capitalised words: titles, common given names, and words that are no names."""

from __future__ import annotations

# Titles before a name, by the gender they tell; those under "" tell none.
TITLES = {"f": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Mlle", "Sra", "Srta", "Señora", "Señorita", "Doña", "госпожа", "κυρία"),
          "m": ("Mr", "Herr", "Monsieur", "Sr", "Señor", "господин", "κύριος"),
          "": ("Dr", "Dra", "Prof", "Mx")}

# Frequent given names in English, French, German, Spanish, Russian and Greek that are no other words of these languages.
GIVEN_NAMES = {
    "f": ("Amanda Andrea Angela Anna Anne Ann Barbara Carmen Carolina Catherine Christine Claudia Deborah Elena Elizabeth Emily Emma Françoise "
          "Isabel Isabelle Jennifer Jessica Julia Julie Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Martina Mary Michelle "
          "Monika Nathalie Nicole Patricia Petra Sabine Sandra Sarah Sophie Stephanie Susan Susanne Sylvie Teresa Ursula "
          "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна Αικατερίνη Ελένη Μαρία").split(),
    "m": ("Alexander Andreas Andrew Anthony Antonio Brian Carlos Charles Christian Christopher Daniel David Diego Edward Fernando François "
          "Francisco George Hans Jacques James Javier Jean Jeffrey Johannes John Jonathan Joseph José Juan Jürgen Kenneth Kevin Klaus Luis "
          "Manuel Matthew Michael Michel Miguel Nicolas Patrick Paul Pedro Peter Philippe Pierre Richard Robert Ronald Stefan Stephen Steven "
          "Thomas Timothy William Wolfgang Александр Алексей Андрей Владимир Дмитрий Иван Николай Сергей Γιώργος Δημήτρης Νίκος").split(),
}

# Words that often start a sentence, and what may follow a name; none is part of one.
NO_NAMES = ("The This That These Those There Then He She It They We You His Her Their Our My Your In On At By For From But And Or If When While "
            "After Before As What Who Where How Why Not Jr "
            "Le Les Un Une Il Elle Ils Elles Nous Vous Ce Cette Ces Et Mais Dans Pour Avec "
            "Der Die Das Ein Eine Er Sie Es Wir Ihr Und Aber Im Am Mit "
            "El Los Las Una Ella Ellos Y Pero En Por Con").split()

# Surnames that are everyday words as well; alone and without a title, they count as such.
EVERYDAY = "april august march may will can mars mai mayo".split()
