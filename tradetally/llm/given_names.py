"""Given names by script and gender.

Names that are as common as other words or places (April, Austin, Grace, Will) are left out.
"""

_FEMALE = """
Aaliyah Abigail Ada Adela Adele Adriana Agata Agnes Agnieszka Aisha Aishwarya Alba Alejandra Aleksandra Alessandra
Alessia Alexandra Alice Alicia Alina Alison Allison Alma Amanda Amelia Amélie Amina Amy Ana Anastasia Andrea Angela
Angelica Angelina Anika Anita Anja Ann Anna Anne Annette Annika Antonia Anusha Ariana Astrid Audrey Aurora Ayesha Ayşe
Barbara Beata Beatrice Beatriz Belén Bernadette Beth Bethany Bianca Birgit Bożena Brenda Brianna Bridget Brigitte
Brittany Camila Camille Carla Carmen Carol Carolina Caroline Carolyn Catarina Catherine Cecilia Céline Charlotte
Chiara Chloe Chloé Christina Christine Cindy Claire Clara Claudia Clémence Colleen Concepción Consuelo Cristina
Cynthia Dagmar Daniela Danielle Deborah Debra Deepika Denise Diana Diane Dolores Donna Dorota Dorothy Edith Eileen
Elaine Eleanor Elena Eleni Élodie Elif Elisa Elisabeth Eliza Elizabeth Elke Ella Ellen Elsa Emilia Émilie Emily Emma
Erica Erika Esmeralda Esther Eva Evelyn Ewa Farah Fatima Fatma Federica Fernanda Fiona Florence Frances Francesca
Françoise Franziska Freya Gabriela Gabrielle Gemma Geraldine Gertrud Gillian Giovanna Giulia Gloria Greta Guadalupe
Gudrun Hanna Hannah Hatice Heather Heidi Helen Helena Helga Hélène Henrietta Hilary Hildegard Ida Ilaria Imani Inès
Inés Ingrid Irene Irina Irma Isabel Isabella Isabelle Ivana Jacqueline Jana Jane Janet Janice Jasmin Jeanne Jelena
Jennifer Jenny Jessica Jill Joan Joanna Johanna Josefina Josephine Joyce Juana Judith Judy Julia Juliana Julie
Juliette Justyna Kamala Karen Karin Karina Katarzyna Kate Katharina Katherine Kathleen Kathryn Katie Katja Kavita
Kavya Kayla Kerstin Khadija Kimberly Kinga Kirsten Klara Kristen Kristin Kristina Lakshmi Larissa Laura Lauren Layla
Lea Léa Leila Lena Leonie Leticia Linda Lisa Liza Lorena Lorraine Louise Lucia Lucía Lucie Lucy Ludmila Luisa Luise
Lydia Madeleine Madison Magdalena Maja Małgorzata Manon Manuela Margaret Margarita Margot Marguerite Maria María
Mariam Mariana Marianne Marie Marina Marion Marisol Marjorie Marlene Marta Martha Martina Martine Mary Maryam Mathilde
Matilda Maureen Megan Meera Melanie Melissa Mercedes Mia Michelle Mila Milena Miriam Molly Mónica Monica Monika
Monique Nadia Nadine Nancy Naomi Natalia Natalie Natasha Nathalie Neha Nicole Nina Noémie Nora Noura Olga Olivia
Pamela Paola Patricia Paula Pauline Penelope Petra Philippa Phyllis Pilar Pooja Priya Priyanka Rachel Radha Raquel
Rebecca Regina Renata Renate Rita Roberta Rocío Rosa Rosalind Rosemary Roxana Ruth Sabine Sabrina Sally Salma Samantha
Samira Sandra Sara Sarah Saskia Shannon Sharon Sheila Shirley Shreya Silke Silvia Simone Sneha Sofia Sofía Soledad
Sonia Sophia Sophie Stefanie Stella Stephanie Sunita Susan Susana Susanne Suzanne Svetlana Sylvia Sylvie Tamara Tanja
Tatiana Teresa Thérèse Theresa Tiffany Tina Tracy Ulrike Ursula Usha Valentina Valeria Valérie Vanessa Vera Verónica
Veronica Victoria Virginie Vivian Wanda Wendy Wiktoria Xenia Ximena Yasmin Yolanda Yvonne Zainab Zeynep Zofia Zoe Zoé
Zuzana
"""
_MALE = """
Aaron Abdul Abdullah Abraham Adam Adrian Adrián Agustín Ahmad Ahmed Ahmet Alan Albert Alberto Alejandro Aleksander
Alessandro Alexander Alexandre Alexandru Alfonso Alfred Alfredo Ali Alistair Allen Álvaro Amir Amit Anders Andre André
Andreas Andrei Andrés Andrew Andrzej Angelo Anil Anthony Antoine Anton Antonio António Arjun Armando Arnold Arthur
Arturo Arun Ashok Barry Bartosz Bastian Benjamin Benoît Bernard Bernd Bernhard Björn Bogdan Boris Brandon Brian Bruce
Bruno Bryan Carl Carlos Cédric César Charles Christoph Christophe Christopher Claude Claudio Clément Connor Craig
Cristian Curtis Dale Damien Daniel Darren Dave David Davide Deepak Dennis Derek Didier Diego Dieter Dietrich Dirk
Dmitri Dominik Dominique Donald Douglas Duncan Dylan Eamon Edgar Eduardo Edward Edwin Elias Elijah Emanuel Emil Emilio
Emmanuel Emre Enrico Enrique Eric Erik Ernest Ernesto Ethan Étienne Eugene Evan Fabian Fabio Fabrice Federico Felipe
Felix Fernando Filip Florian Francesco Francisco Franck François Frank Franz Fred Frederick Frédéric Friedrich Gabriel
Gareth Gary Geoffrey George Georg Gerald Gerard Gérard Gerardo Gerhard Gilbert Gilles Giorgio Giovanni Giuseppe
Gonzalo Gordon Graham Greg Gregory Grzegorz Guillaume Guillermo Günter Günther Gustavo Hamza Hans Harald Harold Harry
Hasan Hassan Hector Héctor Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann Horst Howard Hugh Hugo Hussein Ian
Ibrahim Ignacio Igor Imran Ismail Isaac Ivan Iván Jacek Jack Jacob Jacques Jaime Jakob Jakub James Jan Jason Javier
Jeffrey Jeremy Jérôme Jerry Jerzy Jesús Joachim João Joaquín Johan Johann Johannes John Jonas Jonathan Jorge José
Josef Joseph Joshua Juan Jules Julian Julien Jürgen Justin Kamil Karim Karl Keith Kenneth Kevin Khalid Klaus Konrad
Konstantin Krishna Krzysztof Kumar Kurt Kyle Lars Laurent Lawrence Leon Léon Leonard Leonardo Leroy Liam Lorenzo Louis
Luca Lucas Ludwig Luigi Luis Lukas Łukasz Maciej Mahmoud Malcolm Manfred Manuel Marc Marcel Marcelo Marcin Marco
Marcos Marcus Marek Mario Mariusz Mark Markus Martin Mateo Mateusz Mathieu Matteo Matthew Matthias Maurice Mauricio
Max Maximilian Mehmet Michael Michał Michel Miguel Mikhail Milan Miroslav Mohamed Mohammad Mohammed Muhammad Murat
Mustafa Nathan Nathaniel Neil Nicholas Nicolas Nicolás Niklas Nikolai Nils Noah Norbert Norman Olaf Oleg Oliver
Olivier Omar Oscar Óscar Osama Otto Pablo Paolo Pascal Patrice Patrick Paul Paulo Paweł Pedro Peter Petr Philip
Philipp Philippe Phillip Pierre Pietro Piotr Rafael Rahul Raj Rajesh Ralf Ralph Ramón Raphaël Raúl Ravi Raymond Rémi
René Ricardo Riccardo Richard Rainer Robert Roberto Rodrigo Roger Rohan Roland Rolf Romain Ronald Rubén Rudolf Russell
Ryan Salvatore Samir Samuel Sandeep Sanjay Santiago Scott Sean Sebastian Sébastien Serge Sergio Sergey Seth Shane
Simon Stanisław Stefan Stefano Stephen Steve Steven Stuart Suresh Sven Tadeusz Tariq Terence Theodore Thibault Thomas
Thorsten Tim Timothy Tobias Todd Tom Tomás Tomasz Tony Travis Trevor Tyler Ulrich Uwe Valentin Vicente Victor Víctor
Vijay Vikram Vincent Vincenzo Vladimir Walter Wayne Werner Wilhelm William Wojciech Wolfgang Xavier Yannick Yves
Youssef Yusuf Zachary Zbigniew
"""
# Given to people of any gender.
_ANY = """
Alex Ashley Cameron Casey Chris Dana Francis Jamie Jean Jesse Kelly Kim Leslie Lindsay Morgan Nicola Pat Quinn Robin
Sam Sasha Sidney Stacy Taylor Terry Toni Wei Xin Yan Yu Hiroshi Yuki Akira Haruki Kenji Takashi Satoshi Naoko Sakura
Ming Jing Ying Xiao Jun Hui Minh Nguyen Thanh Tuan Linh Ji-hoon Min-jun Seo-yeon Ngozi Chidi Kwame Kofi Amara Chinedu
Oluwaseun Thabo
"""
_CYRILLIC_FEMALE = """
Александра Алина Алла Анастасия Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Диана Екатерина Елена
Елизавета Жанна Зинаида Инна Ирина Карина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда
Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна
"""
_CYRILLIC_MALE = """
Александр Алексей Анатолий Андрей Антон Аркадий Артем Артём Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий
Владимир Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл
Константин Леонид Максим Матвей Михаил Никита Николай Олег Павел Петр Пётр Роман Руслан Семён Сергей Станислав Степан
Тимофей Тимур Фёдор Юрий Ярослав
"""
_GREEK_FEMALE = """
Αγγελική Αικατερίνη Αλεξάνδρα Αναστασία Άννα Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα Κατερίνα
Κωνσταντίνα Μαρία Παναγιώτα Παρασκευή Σοφία Χριστίνα
"""
_GREEK_MALE = """
Αθανάσιος Αλέξανδρος Ανδρέας Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ιωάννης Κώστας Κωνσταντίνος
Μιχάλης Νίκος Νικόλαος Παναγιώτης Πέτρος Σπύρος Χρήστος
"""
# Names in a group are replaced by each other.
GIVEN_NAMES = tuple(tuple(names.split()) for names in (
    _FEMALE, _MALE, _ANY, _CYRILLIC_FEMALE, _CYRILLIC_MALE, _GREEK_FEMALE, _GREEK_MALE))
