"""Common given names by script and gender, used to detect person names in text and as surrogates for them."""

GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amelia Anna Barbara Camille Carmen Charlotte Chloé Claudia Elena Elizabeth Emily Emma
        Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria
        Marie Mary María Monika Nathalie Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François George
        Hans Henry Jacques James Javier John Joseph José Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed
        Nicolas Oliver Pablo Paul Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Αναστασία Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Γιάννης Δημήτριος Ιωάννης Κωνσταντίνος Νίκος Νικόλαος Παναγιώτης".split(),
}
